"""Declared schemas of the stored tables and of the typed logs.

Text sources are read with these schemas instead of inferring them, so a
column that changes type fails at read time instead of silently turning into
something else further down the plan.
"""

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampType()
_DT = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The report log as exported from the shared sheet: measures arrive as text.
SALES_REPORTS = _struct(
    ("seq", _L), ("received_at", _TS), ("date", _S), ("outlet", _S),
    ("unit", _S), ("quantity", _S), ("liters_sold", _S),
)

# The giveaway log: one row per reported hand-out, quantity counts gifts.
GIVEAWAY_REPORTS = _struct(
    ("seq", _L), ("received_at", _TS), ("date", _S), ("outlet", _S),
    ("promo", _S), ("merch_type", _S), ("quantity", _S),
)

# Form entries waiting for intake (both forms share one table).
SUBMISSIONS = _struct(
    ("sub_id", _L), ("received_at", _TS), ("form", _S), ("date", _DT),
    ("outlet", _S), ("unit", _S), ("merch_type", _S), ("quantity", _D),
)

RULE_DOCS = _struct(("outlet", _S), ("body", _S))
RULE_LISTS = T.StructType([
    T.StructField("outlet", _S, True),
    T.StructField("entries", T.ArrayType(_S, True), True),
])
GIVEAWAY_RATES = _struct(("outlet", _S), ("merch_type", _S), ("liters_per_item", _L))
OPENING_STOCK = _struct(("outlet", _S), ("merch_type", _S), ("initial_stock", _L))
BASELINES = _struct(("outlet", _S), ("history_avg", _L), ("growth", _S))

TABLES = {
    "sales_reports": SALES_REPORTS,
    "giveaway_reports": GIVEAWAY_REPORTS,
    "submissions": SUBMISSIONS,
    "rule_docs": RULE_DOCS,
    "rule_lists": RULE_LISTS,
    "giveaway_rates": GIVEAWAY_RATES,
    "opening_stock": OPENING_STOCK,
    "baselines": BASELINES,
}

# Typed logs produced by cleaning.
CLEAN_SALES_LOG = _struct(
    ("seq", _L), ("received_at", _TS), ("date", _DT), ("outlet", _S),
    ("unit", _S), ("quantity", _D), ("liters_sold", _D),
)
CLEAN_GIVEAWAY_LOG = _struct(
    ("seq", _L), ("received_at", _TS), ("date", _DT), ("outlet", _S),
    ("promo", _S), ("merch_type", _S), ("quantity", _D),
)

# Flat rule table shared by every reward operator.
RULES = _struct(("outlet", _S), ("rule_pos", T.IntegerType()), ("item", _S),
                ("unit", _S), ("threshold", _L))

# Shapes of the two rule documents.
RULE_DOC_BODY = "map<string,struct<unit:string,qty:bigint>>"
RULE_LIST_ENTRY = "struct<reward:string,unit:string,threshold:bigint,required_qty:bigint>"
