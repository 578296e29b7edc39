"""SQL dump handling: line cleaning, INSERT parsing, file comparison and merging.

Dump lines arrive as ``file, line_no, line``. Parsing selects statements by their
``INSERT INTO `vertexdata` VALUES`` prefix and reads every tuple with a regular
expression that understands quoted SQL text, so commas, semicolons and escaped
quotes inside a link id survive. Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import java_trim
from tessera.operators.indexing import stored_in_order

# Statement prefix of the segment table rows in a dump.
VERTEX_PREFIX = "INSERT INTO `vertexdata` VALUES"

# Possessive quantifiers keep the matcher from recursing, so neither the number of tuples in a
# statement nor the length of a quoted text is limited.
_INT = r"[+-]?[0-9]++"
_NUM = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+"
_STR = r"'([^'\\]*+(?:(?:\\.|'')[^'\\]*+)*+)'"
_S = r"\s*+"


def _tuple_pattern(whole: str) -> str:
    """One eight-field tuple: (segment_id,'link_id',vtx_1,vty_1,vtx_2,vty_2,mesh1,mesh2)."""
    return (
        r"(?s)\(" + _S + f"({whole})" + _S + "," + _S + _STR
        + "".join(_S + "," + _S + f"({_NUM})" for _ in range(4))
        + "".join(_S + "," + _S + f"({whole})" for _ in range(2))
        + _S + r"\)"
    )


def _statement_pattern(whole: str) -> str:
    """A whole line with one statement of the segment table, whose values are nothing but tuples."""
    one = _tuple_pattern(whole)
    return rf"^[\x00-\x20]*+{VERTEX_PREFIX}{_S}{one}(?:{_S},{_S}{one})*+{_S};[\x00-\x20]*+\z"


TUPLE_PATTERN = _tuple_pattern(_INT)
# The whole numbers of a tuple by their group in the pattern.
_INT_GROUPS = (1, 7, 8)
# Whole numbers of up to 18 digits always fit 64 bits.
_SHORT_INT = r"[+-]?[0-9]{1,18}+"

PAIR_SUFFIX = r"_[ab]\.sql$"


def trim_lines(lines: DataFrame) -> DataFrame:
    """Every line trimmed of characters up to U+0020 at both ends; empty lines stay."""
    return lines.select("file", "line_no", java_trim("line").alias("line"))


def drop_short_lines(lines: DataFrame) -> DataFrame:
    """Trimmed lines of two or more characters (code points)."""
    return trim_lines(lines).where(F.length("line") > 1)


def skip_preamble(lines: DataFrame, n: int = 38) -> DataFrame:
    """Lines at 0-based position ``n`` or later within their file, unchanged."""
    return lines.where(F.col("line_no") >= n).select("file", "line_no", "line")


def value_list(lines: DataFrame) -> DataFrame:
    """``INSERT`` lines of the segment table as bare value lists ending in ','.

    Only lines that start exactly with the prefix count. The statement-ending
    ';' (the last one, possibly followed by blanks) becomes ','.
    """
    rest = F.expr(f"substring(line, {len(VERTEX_PREFIX) + 1})")
    return lines.where(F.col("line").startswith(VERTEX_PREFIX)).select(
        "file", "line_no", F.regexp_replace(rest, r";([\x00-\x20]*)$", ",$1").alias("text")
    )


def _unquote(raw: Column) -> Column:
    """Undo SQL quoting inside a quoted value: '' and backslash escapes."""
    return F.regexp_replace(F.regexp_replace(raw, "''", "'"), r"(?s)\\(.)", "$1")


def classify_vertex_lines(lines: DataFrame) -> DataFrame:
    """Tag segment-table statements: ``_is_vertex`` and whether all their values parse."""
    is_vertex = java_trim("line").startswith(VERTEX_PREFIX)
    # Almost every statement passes the first pattern; only others have their numbers tried one by one.
    fits = F.col("line").rlike(_statement_pattern(_INT))
    for group in _INT_GROUPS:
        fits = fits & F.forall(
            F.regexp_extract_all("line", F.lit(TUPLE_PATTERN), F.lit(group)), lambda n: n.try_cast("long").isNotNull()
        )
    parses = F.col("line").rlike(_statement_pattern(_SHORT_INT)) | fits
    return lines.select("*", is_vertex.alias("_is_vertex"), parses.alias("_parses"))


def parse_segments(lines: DataFrame, keep_tuple_no: bool = False) -> DataFrame:
    """One typed segment row per tuple of every parsable segment-table statement."""
    tagged = classify_vertex_lines(lines).where("_parses")
    tuples = tagged.select(
        "file", "line_no",
        F.posexplode(F.regexp_extract_all("line", F.lit(TUPLE_PATTERN), 0)).alias("tuple_no", "_t"),
    )
    # Each tuple already matched the full pattern, so its layout is known: the
    # quoted link id is the only quoted text, and with it, blanks and brackets
    # removed the rest splits on commas into the seven numbers.
    link = F.regexp_extract("_t", "(?s)" + _STR, 1)
    nums = F.split(F.regexp_replace("_t", "(?s)" + _STR + r"|[\s()]", ""), ",")
    cols = [
        "file", "line_no",
        nums.getItem(0).cast("long").alias("segment_id"),
        _unquote(link).alias("link_id"),
        nums.getItem(2).cast("double").alias("vtx_1"),
        nums.getItem(3).cast("double").alias("vty_1"),
        nums.getItem(4).cast("double").alias("vtx_2"),
        nums.getItem(5).cast("double").alias("vty_2"),
        nums.getItem(6).cast("long").alias("mesh1"),
        nums.getItem(7).cast("long").alias("mesh2"),
    ]
    if keep_tuple_no:
        cols.append(F.col("tuple_no").cast("int").alias("tuple_no"))
    return tuples.select(*cols)


def quarantine(lines: DataFrame) -> DataFrame:
    """Segment-table statements that do not parse into eight-field tuples."""
    return classify_vertex_lines(lines).where(F.col("_is_vertex") & ~F.col("_parses")).select("file", "line_no", "line")


def pair_name(file: Column | str = "file") -> Column:
    """The pair a dump file belongs to: its name without ``_a.sql`` / ``_b.sql``."""
    file = F.col(file) if isinstance(file, str) else file
    return F.when(file.rlike(PAIR_SUFFIX), F.regexp_replace(file, PAIR_SUFFIX, ""))


def pair_side(file: Column | str = "file") -> Column:
    file = F.col(file) if isinstance(file, str) else file
    return F.regexp_extract(file, r"_([ab])\.sql$", 1)


def common_lines(lines: DataFrame) -> DataFrame:
    """Multiset intersection of trimmed lines per file pair: ``copies = min(m, k)``.

    Counting is a partial/final aggregate, so a line repeated many times (blank
    lines, trailers) is combined map-side; the join then sees one row per
    distinct line and side.
    """
    t = lines.select(pair_name().alias("pair"), pair_side().alias("side"), java_trim("line").alias("line"))
    counts = t.where(F.col("pair").isNotNull()).groupBy("pair", "side", "line").agg(F.count("*").alias("n"))
    a = counts.where("side = 'a'").select("pair", "line", F.col("n").alias("m"))
    b = counts.where("side = 'b'").select("pair", "line", F.col("n").alias("k"))
    return a.join(b, ["pair", "line"]).select("pair", "line", F.least("m", "k").alias("copies"))


def line_differences(lines: DataFrame) -> DataFrame:
    """Multiset difference of trimmed lines per file pair: a line ``m`` times in one
    file and ``k`` times in its partner is extra ``m - k`` times on the side with more.

    Files without a partner count against an empty file.
    """
    t = lines.select(pair_name().alias("pair"), pair_side().alias("side"), java_trim("line").alias("line"))
    t = t.where(F.col("pair").isNotNull())
    counts = t.groupBy("pair", "line").agg(
        F.count(F.when(F.col("side") == "a", 1)).alias("m"), F.count(F.when(F.col("side") == "b", 1)).alias("k")
    )
    a = counts.where(F.col("m") > F.col("k")).select("pair", F.lit("a").alias("side"), "line",
                                                     (F.col("m") - F.col("k")).alias("copies"))
    b = counts.where(F.col("k") > F.col("m")).select("pair", F.lit("b").alias("side"), "line",
                                                     (F.col("k") - F.col("m")).alias("copies"))
    return a.unionByName(b)


def common_line_text(common: DataFrame, chunk: int = 1024) -> DataFrame:
    """Each common copy as the text line ``LINE -> LINE``.

    Copies are written out in runs of at most ``chunk``. The runs are spread evenly over the
    tasks first, so no line's copies meet in one of them.
    """
    text = F.concat_ws(" -> ", "line", "line").alias("_text")
    starts = F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(chunk).cast("long"))
    runs = common.select(text, "copies", F.explode(starts).alias("_at")).repartition("_text", "_at")
    size = F.least(F.lit(chunk).cast("long"), F.col("copies") - F.col("_at")).cast("int")
    return runs.select(F.explode(F.array_repeat("_text", size)).alias("value"))


def line_index(lines: DataFrame) -> DataFrame:
    """Gap-free 0-based index over all lines ordered by file name, then line_no."""
    return stored_in_order(lines.select("file", "line_no"), ["file", "line_no"], "row_index")


def pair_by_position(lines: DataFrame) -> DataFrame:
    """The n-th line of each ``_a`` file next to the n-th line of its ``_b`` file."""
    t = lines.select(pair_name().alias("pair"), pair_side().alias("side"), "line_no", "line").where(F.col("pair").isNotNull())
    a = t.where("side = 'a'").select("pair", "line_no", F.col("line").alias("line_a"))
    b = t.where("side = 'b'").select("pair", "line_no", F.col("line").alias("line_b"))
    return a.join(b, ["pair", "line_no"])


SEGMENT_VALUE_COLUMNS = ["link_id", "vtx_1", "vty_1", "vtx_2", "vty_2", "mesh1", "mesh2"]


def latest_per_segment(segments: DataFrame) -> DataFrame:
    """Within each pair and side, the occurrence of a segment id with the greatest
    line position (then tuple position) wins. A max over a struct is a
    partial aggregate, so repeated ids are combined map-side."""
    s = segments.select(pair_name().alias("pair"), pair_side().alias("side"), "*").where(F.col("pair").isNotNull())
    best = F.max(F.struct("line_no", "tuple_no", *SEGMENT_VALUE_COLUMNS)).alias("_best")
    agg = s.groupBy("pair", "side", "segment_id").agg(best)
    return agg.select("pair", "side", "segment_id", *[F.col(f"_best.{c}").alias(c) for c in SEGMENT_VALUE_COLUMNS])


def upsert(target: DataFrame, updates: DataFrame, keys: list[str], values: list[str], source: str) -> DataFrame:
    """Rows of ``updates`` replace rows of ``target`` with the same keys, new keys are
    added, and untouched target rows stay; ``source`` of replaced rows is ``source``.

    ``target`` carries a ``source`` column; a full outer join on the keys does the
    merge, so running it again with the same updates gives the same table.
    """
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in values + ["source"]])
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in values], F.lit(True).alias("_hit"))
    j = t.join(u, keys, "full_outer")
    hit = F.col("_hit").isNotNull()
    return j.select(
        *keys,
        *[F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in values],
        F.when(hit, F.lit(source)).otherwise(F.col("_t_source")).alias("source"),
    )


def merge_pairs(segments: DataFrame) -> DataFrame:
    """Upsert each pair's ``_b`` segments into its ``_a`` segments by segment id."""
    latest = latest_per_segment(segments)
    base = latest.where("side = 'a'").drop("side").withColumn("source", F.lit("a"))
    later = latest.where("side = 'b'").drop("side")
    return upsert(base, later, ["pair", "segment_id"], SEGMENT_VALUE_COLUMNS, "b")
