"""Loading reward rules from their two stored forms.

Map form (``rule_docs``): one JSON object per outlet, gift name ->
``{"unit": text, "qty": n}``, in rule order.  List form (``rule_lists``): an
array of JSON objects ``{"reward", "unit", "threshold" | "required_qty"}``, in
order, where a gift may appear more than once.

Both flatten to one table ``outlet, rule_pos, item, unit, threshold`` that
every reward operator joins against.  Entries whose threshold is missing, zero
or negative are kept out of that table (a division by them would be
meaningless) and reported by ``rule_problems``.  A document of the wrong shape
fails the load instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens import schemas

_FAILFAST = {"mode": "FAILFAST"}


def rule_doc_entries(rule_docs: DataFrame) -> DataFrame:
    """Every key of every map-form document, valid or not.

    An empty document keeps one row with a NULL rule_pos and item, so that
    its outlet stays known.  Columns: outlet, rule_pos, item, unit, threshold.
    """
    body = F.from_json("body", schemas.RULE_DOC_BODY, _FAILFAST)
    return (rule_docs
            .select("outlet", F.posexplode_outer(body).alias("pos", "item", "rule"))
            .select("outlet",
                    (F.col("pos") + 1).cast("int").alias("rule_pos"),
                    "item",
                    F.col("rule.unit").alias("unit"),
                    F.col("rule.qty").alias("threshold")))


def rule_list_entries(rule_lists: DataFrame) -> DataFrame:
    """Every element of every list-form document, valid or not.

    The threshold is the ``threshold`` field, else ``required_qty``.  An empty
    list keeps one row with a NULL rule_pos.
    """
    exploded = rule_lists.select("outlet", F.posexplode_outer("entries").alias("pos", "entry"))
    parsed = exploded.select("outlet", "pos", F.from_json("entry", schemas.RULE_LIST_ENTRY, _FAILFAST).alias("e"))
    return parsed.select("outlet",
                         (F.col("pos") + 1).cast("int").alias("rule_pos"),
                         F.col("e.reward").alias("item"),
                         F.col("e.unit").alias("unit"),
                         F.coalesce("e.threshold", "e.required_qty").alias("threshold"))


def _valid(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("rule_pos").isNotNull() & (F.col("threshold") > 0))


def load_rules(rule_docs: DataFrame) -> DataFrame:
    """Map-form documents flattened to one row per valid rule, in document order."""
    return _valid(rule_doc_entries(rule_docs))


def load_rule_lists(rule_lists: DataFrame) -> DataFrame:
    """List-form documents flattened to one row per valid entry."""
    return _valid(rule_list_entries(rule_lists))


def known_outlets(rule_docs: DataFrame) -> DataFrame:
    """Outlets that have a rule document, empty documents included (one column)."""
    return rule_docs.select("outlet").where(F.col("outlet").isNotNull()).dropDuplicates(["outlet"])


def _problems(entries: DataFrame, source: str) -> DataFrame:
    bad = entries.where(F.col("rule_pos").isNotNull() & ~F.coalesce(F.col("threshold") > 0, F.lit(False)))
    return bad.select(F.lit(source).alias("source"), "outlet", "rule_pos", "item", "unit", "threshold",
                      F.when(F.col("threshold").isNull(), F.lit("missing"))
                      .otherwise(F.lit("not_positive")).alias("reason"))


def rule_doc_problems(rule_docs: DataFrame) -> DataFrame:
    """Quarantine of the map-form loader (see ``rule_problems``)."""
    return _problems(rule_doc_entries(rule_docs), "docs")


def rule_list_problems(rule_lists: DataFrame) -> DataFrame:
    """Quarantine of the list-form loader (see ``rule_problems``)."""
    return _problems(rule_list_entries(rule_lists), "lists")


def rule_problems(rule_docs: DataFrame, rule_lists: DataFrame) -> DataFrame:
    """Rule entries left out at load, from both forms, with the reason.

    Columns: source (docs | lists), outlet, rule_pos, item, unit, threshold,
    reason (missing | not_positive).  This is the quarantine of the loaders.
    """
    return rule_doc_problems(rule_docs).unionByName(rule_list_problems(rule_lists))


def _read_document(spark, path: str, rules: str) -> DataFrame:
    """The one JSON object of a rule file, as ``outlet_pos`` (from 0), outlet and rules.

    A file that is blank, of another shape, or null for an outlet fails the
    read, and so does a folder that does not hold exactly one file.
    """
    files = spark.read.text(path, wholetext=True).agg(F.collect_list("value").alias("files"))
    doc = F.from_json(F.get("files", F.lit(0)), f"map<string,{rules}>", _FAILFAST)
    wrong = (F.size("files") != 1) | F.coalesce(F.exists(F.map_values(doc), lambda r: r.isNull()), F.lit(True))
    checked = F.when(wrong, F.raise_error(F.lit(f"not a rule file: {path}"))).otherwise(doc)
    return files.select(F.posexplode(checked).alias("outlet_pos", "outlet", "rules"))


def read_rule_file(spark, path: str) -> DataFrame:
    """Read a whole map-form rule file ``{outlet: {gift: {"unit", "qty"}}}``
    into the ``rule_docs`` shape (``outlet, body``), keeping document order.

    The file is parsed with a declared shape and fails when it does not fit.
    """
    return _read_document(spark, path, schemas.RULE_DOC_BODY).select("outlet", F.to_json("rules").alias("body"))


def read_rule_list_file(spark, path: str) -> DataFrame:
    """Read a whole list-form rule file ``{outlet: [entry, ...]}`` into the
    ``rule_lists`` shape (``outlet, entries``), with each outlet's place in
    the file, from 1, as ``outlet_pos``.

    An entry may be a JSON object or a JSON string holding one; both arrive
    as the object's JSON text.
    """
    outlets = _read_document(spark, path, "array<string>")
    return outlets.select("outlet", F.col("rules").alias("entries"), (F.col("outlet_pos") + 1).alias("outlet_pos"))


def with_thresholds(rule_docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Map-form documents with the ``qty`` of some rules replaced: ``outlet, body``.

    ``thresholds`` has ``outlet, rule_pos, new_threshold``.  Gifts keep their
    order, and all else stays as stored.
    """
    entries = rule_docs.select("outlet", F.posexplode_outer(F.from_json("body", "map<string,string>", _FAILFAST)).alias("pos", "item", "rule"))
    changed = entries.withColumn("rule_pos", F.col("pos") + 1).join(
        thresholds.select("outlet", "rule_pos", "new_threshold"), ["outlet", "rule_pos"], "left")
    quantity = F.concat(F.lit('"qty": '), F.col("new_threshold").cast("string"))
    rule = F.coalesce(F.regexp_replace("rule", F.lit(r'"qty"\s*:\s*[0-9]+'), quantity), "rule")
    line = F.concat(_json_text("item"), F.lit(": "), rule)
    in_order = F.sort_array(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", line.alias("line")))))
    return changed.groupBy("outlet").agg(F.concat(F.lit("{"), F.array_join(in_order["line"], ", "), F.lit("}")).alias("body"))


def _json_text(name: str) -> F.Column:
    """A text column as a quoted JSON string."""
    return F.regexp_replace(F.to_json(F.array(name)), r"^\[|\]$", "")


def write_rule_file(rule_docs: DataFrame, path: str) -> None:
    """Write all documents as the one JSON object that ``read_rule_file`` reads, outlets in order of name."""
    first = rule_docs.agg(F.min("outlet")).scalar()
    comma = F.when(F.col("outlet") == first, F.lit("")).otherwise(F.lit(","))
    lines = rule_docs.select(F.lit(1).alias("place"), "outlet", F.concat(comma, _json_text("outlet"), F.lit(": "), "body").alias("value"))
    ends = rule_docs.sparkSession.createDataFrame([(0, None, "{"), (2, None, "}")], "place int, outlet string, value string")
    # A rule file is one file, so one task writes it, line by line.
    lines.unionByName(ends).repartitionByRange(1, "place").sortWithinPartitions("place", "outlet").select("value").write.text(path)
