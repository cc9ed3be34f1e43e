"""Categorical encoding: fitted label dictionaries, fixed 0/1 mappings and one-hot columns.

A dictionary is a long table ``(column_name, original_value, imputed_value)``: for each
attribute, its distinct values numbered 0, 1, 2, ... in ascending code-point order of the exact
text, with a missing value (if present) as one more class with the highest code.  Fitting and
applying are separate, so a saved dictionary can be reused instead of refitted.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.operators.joins import (
    BROADCAST_ROW_LIMIT,
    checked_broadcast,
    dimension_join,
    dimension_rows,
)
from fareline.session import checkpoint_dir

ATTRIBUTE = "column_name"
VALUE = "original_value"
CODE = "imputed_value"

# Vocabularies up to this many values per attribute are numbered by one window task each;
# larger ones are range-partitioned and numbered with per-partition offsets.
LOCAL_NUMBERING_LIMIT = 1_000_000

# Fixed mappings of the two binary attributes, as the cleaning job encodes them.
STORE_AND_FWD_MAPPING = {"N": 0, "Y": 1}
TRIP_TYPE_MAPPING = {"Street-hail": 0, "Dispatch": 1}

# Attributes fitted from trip columns: attribute name -> source columns sharing one numbering.
TRIP_DICTIONARY_SOURCES = {
    "rate_type": ("rate_type",),
    "location": ("pu_location", "do_location"),
    "payment_type": ("payment_type",),
}


def vocabulary(df: DataFrame, sources: Mapping[str, Sequence[str]]) -> DataFrame:
    """Distinct ``(column_name, original_value)`` pairs of every attribute, in one scan.

    Each row emits one pair per source column; the distinct aggregate collapses repeats in the
    map tasks, so only the (small) vocabulary is shuffled.
    """
    pairs = [F.struct(F.lit(attr).alias(ATTRIBUTE), F.col(c).cast("string").alias(VALUE))
             for attr, cols in sources.items() for c in cols]
    return df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*").distinct()


def number_values(values: DataFrame, group: str | None = ATTRIBUTE, value: str = VALUE,
                  code: str = CODE, local_limit: int = LOCAL_NUMBERING_LIMIT) -> tuple[DataFrame, dict]:
    """Number the rows of ``values`` 0, 1, 2, ... by ``value`` (NULL last) within ``group``.

    ``values`` must be unique on ``(group, value)``; other columns pass through.  Returns the
    numbered frame and the number of values per group.  The per-group sizes are collected (one
    row per group).  Groups up to ``local_limit`` values use a window partitioned by group;
    larger vocabularies are range-partitioned across the cluster, written to the checkpoint
    folder so that every later read sees the same partitioning, and numbered with
    per-partition offsets (a table with one row per partition and group).
    """
    grouped = values if group else values.withColumn("_g", F.lit(""))
    g = group or "_g"
    sizes = {r[0]: r[1] for r in grouped.groupBy(g).count().collect()}
    order = F.col(value).asc_nulls_last()
    if not sizes or max(sizes.values()) <= local_limit:
        w = Window.partitionBy(g).orderBy(order)
        out = grouped.withColumn(code, (F.row_number().over(w) - 1).cast("long"))
    else:
        out = _distributed_numbering(grouped, g, value, code)
    if not group:
        out = out.drop("_g")
        sizes = {None: sizes.get("", 0)}
    return out, sizes


def _distributed_numbering(values: DataFrame, g: str, value: str, code: str) -> DataFrame:
    checkpoint_dir(values.sparkSession)
    ordered = (values.repartitionByRange(F.col(g), F.col(value).asc_nulls_last())
               .sortWithinPartitions(F.col(g), F.col(value).asc_nulls_last())
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    starts = ordered.groupBy("_pid", g).agg(F.min("_pos").alias("_first"),
                                            F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    n_starts = starts.count()
    joined = ordered.join(checked_broadcast(starts, n_starts), ["_pid", g])
    return joined.withColumn(code, (F.col("_offset") + F.col("_pos") - F.col("_first"))
                             .cast("long")).drop("_pid", "_pos", "_first", "_n", "_offset")


def fit_dictionary(df: DataFrame, sources: Mapping[str, Sequence[str]] = TRIP_DICTIONARY_SOURCES,
                   local_limit: int = LOCAL_NUMBERING_LIMIT) -> tuple[DataFrame, dict]:
    """Fit one dictionary per attribute over the whole of ``df``.

    Returns ``(dictionary, sizes)``.  The vocabulary and the numbered dictionary are cached
    (both have one row per value, and their sizes are counted here): the lookup output and
    every apply step read the numbered rows instead of re-running the fit.
    """
    vocab = vocabulary(df, sources).cache()
    numbered, sizes = number_values(vocab, ATTRIBUTE, VALUE, CODE, local_limit)
    return numbered.cache(), sizes


def attribute_codes(dictionary: DataFrame, attribute: str, dedupe: bool = False) -> DataFrame:
    """``(original_value, imputed_value)`` of one attribute.

    With ``dedupe`` (for saved dictionaries), identical repeated rows count once and a value
    holding several codes keeps the smallest, so applying it never multiplies rows.
    """
    d = dictionary.where(F.col(ATTRIBUTE) == attribute).select(VALUE, CODE)
    if dedupe:
        d = d.groupBy(VALUE).agg(F.min(CODE).alias(CODE))
    return d


def apply_dictionary(df: DataFrame, dictionary: DataFrame, attribute: str,
                     columns: Mapping[str, str], rows: int | None = None,
                     dedupe: bool = False, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add a code column for each ``source column -> code column`` of one attribute.

    A value matches the dictionary row with identical text, NULL matches the NULL class, and a
    value without a match gets a NULL code.  The attribute's codes are broadcast when their row
    count is within ``limit`` (counted here unless ``rows`` is given), so the trips are not
    shuffled; otherwise the join is salted so that a hot value spreads over many tasks.
    """
    codes, n = dimension_rows(attribute_codes(dictionary, attribute, dedupe), rows)
    out = df
    for i, (source, target) in enumerate(columns.items()):
        v, c = f"_v{i}", f"_c{i}"
        d = codes.select(F.col(VALUE).alias(v), F.col(CODE).alias(c))
        out = dimension_join(out, d, source, v, rows=n, limit=limit, null_safe=True)
        if target == source:
            out = out.drop(source)
        out = out.withColumnRenamed(c, target)
    return out


def fixed_code(col: Column | str, mapping: Mapping[str, int],
               on_unmapped: str = "null") -> Column:
    """Code of ``col`` under a fixed mapping; NULL gives NULL.

    Text outside the mapping gives NULL, or fails the job with ``on_unmapped="raise"``.
    """
    c = F.col(col) if isinstance(col, str) else col
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    code = F.when(c.isNotNull(), F.try_element_at(m, c)).cast("int")
    if on_unmapped == "raise":
        return F.when(c.isNotNull() & code.isNull(),
                      F.raise_error(F.concat(F.lit("unmapped value: "), c))).otherwise(code)
    if on_unmapped != "null":
        raise ValueError("on_unmapped must be 'null' or 'raise'")
    return code


def literal_rows(spark: SparkSession, rows: Sequence[Sequence], columns: Mapping[str, str]
                 ) -> DataFrame:
    """A small table of literal rows built from JVM expressions (no Python worker reads it).

    ``columns`` maps each column name to its Spark SQL type.
    """
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, columns.items())])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def mapping_rows(spark: SparkSession, attribute: str, mapping: Mapping[str, int]) -> DataFrame:
    """Lookup rows ``(attribute, value, code)`` for a fixed mapping."""
    return literal_rows(spark, [(attribute, k, int(v)) for k, v in mapping.items()],
                        {ATTRIBUTE: "string", VALUE: "string", CODE: "bigint"})


def lookup_table(spark: SparkSession, fitted: DataFrame) -> DataFrame:
    """The cleaning job's dictionary: fixed flag and trip-type rows plus the fitted attributes."""
    fixed = mapping_rows(spark, "store_and_fwd_flag", STORE_AND_FWD_MAPPING).unionByName(
        mapping_rows(spark, "ordered_through_phone_or_app", TRIP_TYPE_MAPPING))
    return fixed.unionByName(fitted.select(ATTRIBUTE, VALUE, CODE))


def dictionary_values(dictionary: DataFrame, sizes: dict, attribute: str,
                      max_categories: int | None = None) -> list[str]:
    """Non-missing values of a fitted attribute in code order; more than ``max_categories``, if
    given, is an error."""
    if max_categories is not None and sizes.get(attribute, 0) > max_categories + 1:
        raise ValueError(f"{attribute} has more than {max_categories} categories; "
                         "pass them explicitly")
    rows = (dictionary.where((F.col(ATTRIBUTE) == attribute) & F.col(VALUE).isNotNull())
            .orderBy(CODE).select(VALUE).collect())
    return [r[0] for r in rows]


def category_values(df: DataFrame, column: str, max_categories: int | None = None) -> list[str]:
    """Sorted distinct non-missing values of ``column``; more than ``max_categories``, if given, is
    an error."""
    values = df.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column)
    rows = (values if max_categories is None else values.limit(max_categories + 1)).collect()
    if max_categories is not None and len(rows) > max_categories:
        raise ValueError(f"{column} has more than {max_categories} categories; pass them explicitly")
    return [r[0] for r in rows]


def column_names(values: Iterable[str], taken: Iterable[str] = (), prefix: str = "") -> dict[str, str]:
    """A column name for each value: the exact text after ``prefix``.

    Spark and its file formats tell column names apart without regard to case, so a value that equals
    an earlier one but for case gets a number behind it: ``METRO (2)``.  A value that would take the
    name of another column is an error.
    """
    taken, names, used = {t.lower() for t in taken}, {}, set()
    for value in values:
        name, n = prefix + value, 1
        if name.lower() in taken:
            raise ValueError(f"one-hot column name {name!r} clashes with another column")
        while name.lower() in used | taken:
            n += 1
            name = f"{prefix}{value} ({n})"
        used.add(name.lower())
        names[value] = name
    return names


def one_hot(df: DataFrame, column: str, categories: Iterable[str] | None = None,
            prefix: str = "", max_categories: int | None = None) -> DataFrame:
    """Replace ``column`` by one boolean column per category, named by :func:`column_names`.

    Categories default to the sorted distinct values (at most ``max_categories``, if given).  A
    missing value gives false everywhere.
    """
    cats = list(categories) if categories is not None else category_values(df, column, max_categories)
    others = [c for c in df.columns if c != column]
    names = column_names(cats, others, prefix)
    src = F.col(f"`{column}`")
    indicators = [F.coalesce(src == F.lit(c), F.lit(False)).alias(n) for c, n in names.items()]
    return df.select(*[F.col(f"`{c}`") for c in others], *indicators)


def encode_trips(features: DataFrame, dictionary: DataFrame, vendors: Sequence[str],
                 sizes: Mapping[str, int] | None = None) -> DataFrame:
    """Trips with one column per vendor, the fixed codes and those of ``dictionary``.

    ``sizes`` has the number of values of each attribute, if known; without it, repeated dictionary
    rows are read as one."""
    others = [c for c in features.columns if c != "vendor"]
    encoded = one_hot(features, "vendor", vendors).withColumn(
        "store_and_fwd_flag", fixed_code("store_and_fwd_flag", STORE_AND_FWD_MAPPING))
    for attribute, columns in TRIP_DICTIONARY_SOURCES.items():
        encoded = apply_dictionary(encoded, dictionary, attribute, {c: c for c in columns},
                                   rows=(sizes or {}).get(attribute), dedupe=sizes is None)
    encoded = encoded.withColumn("ordered_through_phone_or_app", fixed_code("trip_type", TRIP_TYPE_MAPPING))
    order = [c for c in others if c != "trip_type"] + list(column_names(vendors, others).values())
    return encoded.select(*[F.col(f"`{c}`") for c in order], "ordered_through_phone_or_app")


def extend_dictionary(saved: DataFrame, df: DataFrame,
                      sources: Mapping[str, Sequence[str]] = TRIP_DICTIONARY_SOURCES) -> tuple[DataFrame, int]:
    """``(added, rows)``: a dictionary row for each value of ``df`` that ``saved`` lacks, and their number.

    An attribute's new values are numbered after its greatest saved code (from 0 without one) in
    code-point order, missing last.  Saved rows are never changed, so what they encoded still decodes,
    and adding the rows to ``saved`` leaves nothing to add.
    """
    return add_values(saved, vocabulary(df, sources), sources)


def add_values(saved: DataFrame, values: DataFrame, attributes: Iterable[str]) -> tuple[DataFrame, int]:
    """:func:`extend_dictionary` for distinct ``(column_name, original_value)`` pairs of ``attributes``."""
    known = saved.select(F.col(ATTRIBUTE).alias("_a"), F.col(VALUE).alias("_v")).distinct()
    new = values.join(known, (values[ATTRIBUTE] == known["_a"]) & values[VALUE].eqNullSafe(known["_v"]), "left_anti").cache()
    numbered, sizes = number_values(new)
    # One row for each attribute.
    last = saved.groupBy(F.col(ATTRIBUTE).alias("_a")).agg((F.max(CODE) + 1).alias("_next"))
    added = numbered.join(F.broadcast(last.where(F.col("_a").isin(list(attributes)))), F.col(ATTRIBUTE) == F.col("_a"), "left")
    return added.select(ATTRIBUTE, VALUE, (F.col(CODE) + F.coalesce("_next", F.lit(0))).cast("long").alias(CODE)), sum(sizes.values())


def agreed_spellings(trips: DataFrame, columns: Sequence[str] = ("pu_location", "do_location")) -> DataFrame:
    """``(spelling, place, trip_ends)`` for each distinct text of ``columns``.

    Texts name one place if they differ only in case and white space.  ``place`` is the text that most
    trip ends use, the first in code-point order among equals.
    """
    spellings = (trips.select(F.explode(F.array(*columns)).alias("spelling")).where("spelling is not null")
                 .groupBy("spelling").agg(F.count("*").alias("trip_ends")))
    same = F.lower(F.trim(F.regexp_replace("spelling", r"(?U)\s+", " ")))
    spellings = spellings.withColumn("_same", same)
    places = spellings.groupBy("_same").agg(F.min_by("spelling", F.struct(-F.col("trip_ends"), "spelling")).alias("place"))
    return spellings.join(places, "_same").select("spelling", "place", "trip_ends")
