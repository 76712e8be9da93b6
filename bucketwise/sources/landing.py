"""Typed loading of landing CSV drops held as text lines.

Landing data arrives as rows ``(file_name, line_no, line)``: the physical lines
of CSV files, line 1 of each file being its header. The folder in
``file_name`` names the kind of the drop (``customers/``, ``orders/``...).

Parsing is a single pass of built-in expressions:

* the header of each file gives, for every declared column, its position in
  that file, so fields bind by header name, never by position;
* each data line is validated (quoting, field count, every typed field must
  parse) and a malformed line yields no row;
* one trailing carriage return is dropped and empty lines are skipped.

Headers reach the data lines through a join on ``file_name``. There is one
header row per file, so the header table is broadcast when its row count is
below ``max_broadcast_files``; beyond that it is a shuffle join, where adaptive
execution splits the partition of a very large file.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bucketwise import schemas
from bucketwise.functions import csv as csvf
from bucketwise.operators.joins import broadcast_if_small

# One header row is ~100-200 bytes; 200k files keep the broadcast under ~40 MB.
MAX_BROADCAST_FILES = 200_000

KEPT, DROPPED, BLANK, HEADER = "kept", "dropped", "blank", "header"


def kind_of(file_name: Column) -> Column:
    """The folder that holds the file: its kind. Null for a name without a folder."""
    return F.try_element_at(F.split(file_name, "/"), F.lit(-2))


def _by_kind(kinds: Mapping[str, T.StructType], build) -> Column:
    expr = None
    for kind, schema in kinds.items():
        value = build(schema)
        cond = F.col("kind") == F.lit(kind)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def parse_landing(
    lines: DataFrame,
    kinds: Mapping[str, T.StructType],
    max_broadcast_files: int = MAX_BROADCAST_FILES,
) -> DataFrame:
    """Classify and bind every landing line of the given kinds.

    Returns ``file_name, line_no, kind, status, fields`` where status is one of
    header, kept, dropped, blank and ``fields`` holds the unquoted field text
    in the declared column order of the file's kind (for kept lines).
    """
    kinds = dict(kinds)
    base = lines.select(
        "file_name",
        "line_no",
        kind_of(F.col("file_name")).alias("kind"),
        csvf.strip_one_cr(F.col("line")).alias("text"),
        (F.col("line_no") == 1).alias("is_header"),
    ).where(F.col("kind").isin(list(kinds)))
    return _parse(base, kinds, max_broadcast_files, one_header_per_file=True)


def _parse(
    base: DataFrame,
    kinds: Mapping[str, T.StructType],
    max_broadcast_files: int,
    one_header_per_file: bool,
    parse_time: Callable[[Column], Column] = csvf.parse_landing_timestamp,
) -> DataFrame:
    """Bind and classify lines given as ``file_name, line_no, kind, text, is_header``."""
    headers = (
        base.where(F.col("is_header"))
        .select("file_name", "kind", csvf.unquoted_fields(F.col("text")).alias("names"))
        .select(
            "file_name",
            F.size("names").alias("ncols"),
            _by_kind(
                kinds,
                lambda s: F.array(
                    *[F.array_position(F.col("names"), F.lit(f.name)).cast("int") for f in s.fields]
                ),
            ).alias("pos"),
        )
    )
    if not one_header_per_file:
        headers = headers.groupBy("file_name").agg(F.min(F.struct("ncols", "pos")).alias("h")).select(
            "file_name", "h.ncols", "h.pos"
        )
    headers = broadcast_if_small(headers, max_broadcast_files)

    # Lex each line once: quoting check and raw fields, then bind by position list.
    lexed = base.where(~F.col("is_header")).select(
        "file_name",
        "line_no",
        "kind",
        "text",
        csvf.well_quoted(F.col("text")).alias("quoted_ok"),
        F.when(F.col("text") != "", csvf.unquoted_fields(F.col("text"))).alias("raw"),
    )
    data = lexed.join(headers, "file_name", "left").select(
        "file_name",
        "line_no",
        "kind",
        "text",
        "quoted_ok",
        F.size("raw").alias("nfields"),
        "ncols",
        F.transform(F.col("pos"), lambda p: F.get(F.col("raw"), p - 1)).alias("fields"),
        F.coalesce(F.array_min(F.col("pos")) > 0, F.lit(False)).alias("header_ok"),
    )
    single = next(iter(kinds.values())) if len(kinds) == 1 else None
    if single is not None and single.fields:
        # One kind: convert each field once and classify the line by the result.
        # The conversion is a generator's output, which filters on the status
        # cannot be pushed beneath, so it is evaluated once per line.
        typed = F.struct(
            *[
                csvf.typed_value(F.col("fields")[i], f.dataType, parse_time).alias(f.name)
                for i, f in enumerate(single.fields)
            ]
        )
        data = data.select("*", F.inline(F.array(F.struct(typed.alias("typed")))))
        typed_ok = _all(
            [
                csvf.is_empty(F.col("fields")[i]) | F.col("typed")[f.name].isNotNull()
                for i, f in enumerate(single.fields)
            ]
        )
    else:
        typed_ok = _by_kind(
            kinds,
            lambda s: F.lit(True) if not s.fields else _all(
                [csvf.value_ok(F.col("fields")[i], f.dataType) for i, f in enumerate(s.fields)]
            ),
        )
    status = (
        F.when(F.col("text") == "", F.lit(BLANK))
        .when(
            F.col("header_ok")
            & F.col("quoted_ok")
            & (F.col("nfields") == F.col("ncols"))
            & F.coalesce(typed_ok, F.lit(False)),
            F.lit(KEPT),
        )
        .otherwise(F.lit(DROPPED))
    )
    extra = ["typed"] if "typed" in data.columns else []
    parsed = data.select("file_name", "line_no", "kind", status.alias("status"), "fields", *extra)
    header_rows = base.where(F.col("is_header")).select(
        "file_name", "line_no", "kind", F.lit(HEADER).alias("status"),
        F.lit(None).cast("array<string>").alias("fields"),
        *[F.lit(None).cast(parsed.schema["typed"].dataType).alias("typed") for _ in extra],
    )
    return parsed.unionByName(header_rows)


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def typed_rows(parsed: DataFrame, kind: str, schema: T.StructType) -> DataFrame:
    """Kept lines of one kind as rows of ``schema``."""
    kept = parsed.where((F.col("kind") == kind) & (F.col("status") == KEPT))
    if "typed" in parsed.columns:
        return kept.select(*[F.col("typed")[f.name].alias(f.name) for f in schema.fields])
    return kept.select(
        *[
            csvf.typed_value(F.col("fields")[i], f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)
        ]
    )


def lines_of_kind(lines: DataFrame, kind: str) -> DataFrame:
    """The lines of one kind's CSV drops, headers included."""
    # The plain substring test reaches the Parquet scan, which the exact one does not.
    return lines.where(F.col("file_name").contains(f"{kind}/") & (kind_of(F.col("file_name")) == kind))


def load_kind(lines: DataFrame, kind: str, schema: T.StructType | None = None) -> DataFrame:
    """Load the CSV drops of one kind against its declared schema.

    Fields bind by header name; malformed lines are dropped; repeated lines repeat.
    """
    schema = schema or schemas.kind_schema(kind)
    parsed = parse_landing(lines_of_kind(lines, kind), {kind: schema})
    return typed_rows(parsed, kind, schema)


def load_csv_files(
    spark: SparkSession, path: str, kind: str, schema: T.StructType | None = None
) -> DataFrame:
    """Load CSV files at ``path`` (one record per line, header row) against a declared schema.

    The files are read as text lines. A line whose fields are exactly the
    declared column names, in any order, is a header; it binds the other
    lines of its file by name. Malformed lines are dropped as in
    :func:`load_kind`. Times may also have the form that exports have.
    """
    schema = schema or schemas.kind_schema(kind)
    names = csvf.unquoted_fields(F.col("value"))
    declared = F.array_sort(F.array(*[F.lit(f.name) for f in schema.fields]))
    # Substring checks first, so only lines naming every column get tokenised.
    mentions_all = _all([F.col("value").contains(f.name) for f in schema.fields])
    is_header = F.when(
        mentions_all,
        F.coalesce((F.size(names) == F.lit(len(schema.fields))) & (F.array_sort(names) == declared), F.lit(False)),
    ).otherwise(F.lit(False))
    base = spark.read.text(path).select(
        F.input_file_name().alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(kind).alias("kind"),
        F.col("value").alias("text"),
        is_header.alias("is_header"),
    )
    parsed = _parse(base, {kind: schema}, MAX_BROADCAST_FILES, False, csvf.parse_exported_timestamp)
    return typed_rows(parsed, kind, schema)


def bind_by_header(lines: DataFrame, kind: str) -> DataFrame:
    """Bind a kind's fields to its declared columns by header name, all as strings.

    Values are not type-checked; only field count and quoting reject a line.
    """
    return load_kind(lines, kind, schemas.as_strings(schemas.kind_schema(kind)))


def file_summary(lines: DataFrame, kinds: Mapping[str, T.StructType] | None = None) -> DataFrame:
    """Per file: well-formed (kept), malformed (dropped) and blank data lines."""
    kinds = kinds or {k: schemas.kind_schema(k) for k in schemas.KIND_TABLE}
    parsed = parse_landing(lines, kinds)
    return parsed.groupBy("file_name").agg(*_status_counts())


def _status_counts() -> list[Column]:
    return [
        F.sum(F.when(F.col("status") == s, 1).otherwise(0)).cast("bigint").alias(s)
        for s in (KEPT, DROPPED, BLANK)
    ]


def kind_summary(parsed: DataFrame) -> DataFrame:
    """Per kind: kept and dropped data lines (blank lines count in neither)."""
    return parsed.groupBy("kind").agg(*_status_counts()[:2])


def malformed_lines(
    lines: DataFrame,
    kinds: Mapping[str, T.StructType] | None = None,
    max_broadcast_files: int = MAX_BROADCAST_FILES,
) -> DataFrame:
    """Every malformed data line as it was sent, with the first reason that applies.

    ``quoting``: a quoted field does not end right before a comma or the end
    of the line. ``field_count``: the header has another number of fields.
    ``type``: fields that do not fit their columns, named in ``bad_columns``
    in the header's order. ``header``: the file's header lacks a declared
    column. The lines listed are exactly those that the loads drop.
    """
    kinds = dict(kinds or {k: schemas.kind_schema(k) for k in schemas.KIND_TABLE})
    base = lines.select(
        "file_name",
        "line_no",
        "line",
        kind_of(F.col("file_name")).alias("kind"),
        csvf.strip_one_cr(F.col("line")).alias("text"),
    ).where(F.col("kind").isin(list(kinds)))

    def declared_types(schema: T.StructType) -> Column:
        types = F.create_map(*[F.lit(x) for f in schema.fields for x in (f.name, f.dataType.simpleString())])
        return F.transform("names", lambda name: F.try_element_at(types, name))

    headers = (
        base.where(F.col("line_no") == 1)
        .select("file_name", "kind", csvf.unquoted_fields(F.col("text")).alias("names"))
        .select(
            "file_name",
            "names",
            _by_kind(kinds, declared_types).alias("types"),
            _by_kind(kinds, lambda s: F.size(F.array_except(F.array(*map(F.lit, s.names)), "names")) > 0).alias("lacks"),
        )
        .distinct()
    )
    headers = broadcast_if_small(headers, max_broadcast_files)

    checked = {f.dataType for schema in kinds.values() for f in schema.fields} - {T.StringType()}

    def misfit(x: Column) -> Column:
        fits = F.lit(True)
        for dtype in sorted(checked, key=str):
            fits = F.when(x["types"] == dtype.simpleString(), csvf.typed_value(x["fields"], dtype).isNotNull()).otherwise(fits)
        return ~csvf.is_empty(x["fields"]) & ~fits

    data = base.where((F.col("line_no") != 1) & (F.col("text") != "")).select(
        "file_name", "line_no", "line", "text", csvf.split_fields(F.col("text")).alias("raw")
    )
    bound = data.join(headers, "file_name", "left").withColumn("fields", F.transform("raw", csvf.unquote))
    bad = F.transform(F.filter(F.arrays_zip("names", "types", "fields"), misfit), lambda x: x["names"])
    reason = (
        F.when(F.array_join("raw", ",") != F.col("text"), "quoting")
        .when(~F.size("raw").eqNullSafe(F.size("names")), "field_count")
        .when(F.size(bad) > 0, "type")
        .when(F.col("lacks"), "header")
    )
    return bound.select(
        "file_name",
        "line_no",
        "line",
        reason.alias("reason"),
        F.when(reason == "type", bad).otherwise(F.array().cast("array<string>")).alias("bad_columns"),
    ).where(F.col("reason").isNotNull())
