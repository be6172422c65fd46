"""DuckDB SQL for the cleaned logs and the flat rule tables.

These statements define, independently of the Spark code, what cleaning and
rule loading return; the per-job statements build on them.  The parsing rules
are the library's: a measure is a plain decimal number after trimming ASCII
spaces and tabs, a date is a valid yyyy-MM-dd at the start of the trimmed
text, ended or followed by a space or ``T``.
"""

_TRIM_MEASURE = "trim({c}, ' ' || chr(9))"
_MEASURE = ("CASE WHEN regexp_matches(" + _TRIM_MEASURE + ", '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
            "THEN CAST(" + _TRIM_MEASURE + " AS DOUBLE) END")
_ISO_DATE = ("CAST(try_strptime(NULLIF(regexp_extract(trim({c}, ' '), '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([ T]|$)', 1), ''), "
             "'%Y-%m-%d') AS DATE)")
_DMY_DATE = ("CASE WHEN regexp_matches(trim({c}, ' '), '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') "
             "THEN CAST(try_strptime(trim({c}, ' '), '%d/%m/%Y') AS DATE) END")

MEASURE_QUANTITY = _MEASURE.format(c="r.quantity")
MEASURE_LITERS = _MEASURE.format(c="r.liters_sold")
ISO_DATE = _ISO_DATE.format(c="r.date")
DMY_DATE = _DMY_DATE.format(c="r.date")

# Every non-blank sales row, typed; quantity/liters NULL where unusable.
TYPED_SALES_LOG_SQL = f"""
SELECT r.seq, r.received_at, {ISO_DATE} AS date, r.outlet, r.unit,
       {MEASURE_QUANTITY} AS quantity, {MEASURE_LITERS} AS liters_sold
FROM sales_reports AS r
WHERE coalesce(r.date, r.outlet, r.unit, r.quantity, r.liters_sold) IS NOT NULL
"""

# Default cleaning policy: a row needs a usable quantity.
CLEAN_SALES_LOG_SQL = f"SELECT * FROM ({TYPED_SALES_LOG_SQL}) AS t WHERE quantity IS NOT NULL"

CLEAN_GIVEAWAY_LOG_SQL = f"""
SELECT * FROM (
  SELECT r.seq, r.received_at, {ISO_DATE} AS date, r.outlet, r.promo, r.merch_type,
         {MEASURE_QUANTITY} AS quantity
  FROM giveaway_reports AS r
  WHERE coalesce(r.date, r.outlet, r.promo, r.merch_type, r.quantity) IS NOT NULL
) AS t WHERE quantity IS NOT NULL
"""

# Every key of every map-form document, with its raw threshold.
RULE_DOC_ENTRIES_SQL = """
SELECT outlet, CAST(rule_pos AS INTEGER) AS rule_pos, item,
       json_extract_string(body, '$."' || item || '".unit') AS unit,
       TRY_CAST(json_extract(body, '$."' || item || '".qty') AS BIGINT) AS threshold
FROM (SELECT outlet, body, unnest(json_keys(body)) AS item,
             unnest(range(1, len(json_keys(body)) + 1)) AS rule_pos
      FROM rule_docs) AS k
"""

RULE_LIST_ENTRIES_SQL = """
SELECT outlet, CAST(rule_pos AS INTEGER) AS rule_pos,
       json_extract_string(e, '$.reward') AS item, json_extract_string(e, '$.unit') AS unit,
       coalesce(TRY_CAST(json_extract(e, '$.threshold') AS BIGINT),
                TRY_CAST(json_extract(e, '$.required_qty') AS BIGINT)) AS threshold
FROM (SELECT outlet, unnest(entries) AS e, unnest(range(1, len(entries) + 1)) AS rule_pos
      FROM rule_lists) AS k
"""

RULES_SQL = f"SELECT * FROM ({RULE_DOC_ENTRIES_SQL}) AS d WHERE threshold > 0"
RULE_LIST_RULES_SQL = f"SELECT * FROM ({RULE_LIST_ENTRIES_SQL}) AS d WHERE threshold > 0"

# Per-outlet totals of the default clean log.
OUTLET_TOTALS_SQL = f"""
SELECT outlet,
       coalesce(sum(liters_sold), 0) AS liters_sold,
       coalesce(sum(quantity), 0) AS quantity,
       coalesce(sum(CASE WHEN unit = 'botol' THEN quantity END), 0) AS bottles,
       coalesce(sum(CASE WHEN unit = 'dus' THEN quantity END), 0) AS cartons,
       max(date) AS last_date, min(seq) AS first_seq
FROM ({CLEAN_SALES_LOG_SQL}) AS c
WHERE outlet IS NOT NULL
GROUP BY outlet
"""


def with_clean(body: str) -> str:
    """Prefix a statement with the standard CTEs: clean, totals, rules, lrules."""
    return (f"WITH clean AS ({CLEAN_SALES_LOG_SQL}), totals AS ({OUTLET_TOTALS_SQL}), "
            f"rules AS ({RULES_SQL}), lrules AS ({RULE_LIST_RULES_SQL}), "
            f"gclean AS ({CLEAN_GIVEAWAY_LOG_SQL})\n{body}")
