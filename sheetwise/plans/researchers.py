"""Researcher-registry jobs: conform the national registry, link staff rosters to it by
clean name per period, flag staff with a registry level, and fuzzy or initials-based name
checks for data stewards.

Text columns are first *tidied* (space runs collapsed, spaces beside commas removed) so
that the clean key (commas to spaces, accents folded, ``A``-``Z`` lowercased) of two
spellings of one name agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwise.functions import text
from sheetwise.operators import link
from sheetwise.sources.tables import read_table

REGISTRY_COLUMNS = ["cvu", "researcher_name", "level", "valid_until", "period"]
ROSTER_COLUMNS = ["prof_id", "prof_name", "campus", "school", "period"]


def tidy_text_columns(df: DataFrame) -> DataFrame:
    """Apply :func:`text.tidy_delimiters` to every string column."""
    return df.select(*[
        text.tidy_delimiters(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def conform_registry(registry: DataFrame) -> DataFrame:
    """Registry rows tidied, the end year read as a non-negative integer (dates and words
    give null), plus the clean name key ``SNombre``."""
    r = tidy_text_columns(registry.select(*REGISTRY_COLUMNS))
    r = r.withColumn("valid_until", text.unsigned_long("valid_until"))
    return link.with_clean_key(r, "researcher_name", "SNombre")


def conform_roster(roster: DataFrame) -> DataFrame:
    """Roster rows tidied, plus the clean name key ``SNombre``."""
    s = tidy_text_columns(roster.select(*ROSTER_COLUMNS))
    return link.with_clean_key(s, "prof_name", "SNombre")


def match_by_clean_name(roster: DataFrame, registry: DataFrame) -> DataFrame:
    """Every roster row with the registry rows of the same period and clean key; a row
    without a match appears once with null registry columns.  Null keys never match.

    The join is keyed by (period, key); AQE splits a partition that one very common name
    makes large."""
    s = conform_roster(roster)
    r = conform_registry(registry).select(
        F.col("period").alias("_r_period"), F.col("SNombre").alias("_r_key"),
        "cvu", "researcher_name", "level", "valid_until",
    )
    j = s.join(r, (s.period == r._r_period) & (s.SNombre == r._r_key), "left")
    return j.select(*ROSTER_COLUMNS, "SNombre", "cvu", "researcher_name", "level", "valid_until")


def presence(roster: DataFrame, registry: DataFrame) -> DataFrame:
    """Per (period, prof_id) of the roster: whether any of its rows matches the registry,
    and how many distinct non-empty levels the matches carry.  The expiry is ignored."""
    s = conform_roster(roster).select("period", "prof_id", "SNombre")
    r = (
        conform_registry(registry)
        .filter(F.col("SNombre").isNotNull())
        .select(F.col("period").alias("_r_period"), F.col("SNombre").alias("_r_key"), "level")
        .distinct()
    )
    j = s.join(r, (s.period == r._r_period) & (s.SNombre == r._r_key), "left")
    level = F.when(F.col("level") != "", F.col("level"))
    return j.groupBy("period", "prof_id").agg(
        F.max(F.col("_r_key").isNotNull()).alias("matched"),
        F.count_distinct(level).alias("levels"),
    )


def initials_pairs(left: DataFrame, right: DataFrame, block: str, left_name: str, right_name: str) -> DataFrame:
    """Pairs of distinct spellings in the same block whose word initials agree in order.

    Words split on white space and commas.  An equi-join on (block, initials) finds exactly
    the matching pairs, so no pair outside the answer is ever formed."""
    a = left.select(block, F.col(left_name).alias("_a")).filter(F.col("_a").isNotNull()).distinct()
    b = right.select(block, F.col(right_name).alias("_b")).filter(F.col("_b").isNotNull()).distinct()
    a = a.withColumn("_ini", text.initials("_a")).filter(F.size("_ini") > 0)
    b = b.withColumn("_ini", text.initials("_b")).filter(F.size("_ini") > 0)
    return a.join(b, [block, "_ini"]).select(block, F.col("_a").alias(left_name), F.col("_b").alias(right_name))


# -- bounded edit-distance link -----------------------------------------------------------

def _segments(length: F.Column, k: int) -> list[tuple[F.Column, F.Column]]:
    """Start (1-based) and length of the ``k + 1`` near-equal segments of a string."""
    base = F.floor(length / (k + 1)).cast("int")
    extra = (length - base * (k + 1)).cast("int")
    segs = []
    start = F.lit(1)
    for i in range(k + 1):
        seg_len = base + F.when(F.lit(i) >= F.lit(k + 1) - extra, 1).otherwise(0)
        segs.append((start, seg_len))
        start = start + seg_len
    return segs


def edit_distance_pairs(left: DataFrame, right: DataFrame, block: str, key: str, k: int = 2) -> DataFrame:
    """``(left key, right key, distance)`` for keys of the same block within Levenshtein
    distance ``k`` (over code points).  Exact, without forming all pairs of a block.

    Each right key of length L >= k + 1 is cut into k + 1 segments.  A left key within
    distance k must contain one of them, unchanged, starting within k positions of the
    segment's own start (an edit touches at most one segment, and k edits shift a segment
    by at most k).  Left keys emit their substrings at those positions for each possible L,
    and an equi-join on (block, L, segment number, segment text) yields candidates that
    ``levenshtein(a, b, k)`` then verifies.  Right keys shorter than k + 1 have an empty
    segment; they are few per block and are joined on (block, length window) instead."""
    # Keys are short but each becomes scores of substrings, so they are dealt to all cores, not by size.
    tasks = 4 * left.sparkSession.sparkContext.defaultParallelism
    a = left.select(block, F.col(key).alias("a")).distinct().repartition(tasks, "a").withColumn("la", F.length("a"))
    b = right.select(block, F.col(key).alias("b")).distinct().repartition(tasks, "b").withColumn("lb", F.length("b"))

    # Right side: one row per segment.
    segs = _segments(F.col("lb"), k)
    b_long = b.filter(F.col("lb") >= k + 1).select(
        block, "b", "lb",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("seg"), s.alias("start"), F.substring("b", s, ln).alias("text"))
            for i, (s, ln) in enumerate(segs)
        ])).alias("g"),
    ).select(block, "b", "lb", "g.seg", "g.start", "g.text")

    # Left side: for each candidate length L and segment, the substrings at nearby starts.
    cand_len = F.explode(F.sequence(F.greatest(F.col("la") - k, F.lit(k + 1)), F.col("la") + k)).alias("L")
    a_len = a.select(block, "a", "la", cand_len)
    lsegs = _segments(F.col("L"), k)
    a_seg = a_len.select(
        block, "a", "la", "L",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("seg"), s.alias("start"), ln.alias("len")) for i, (s, ln) in enumerate(lsegs)
        ])).alias("g"),
    ).select(block, "a", "la", "L", "g.seg", "g.start", "g.len")
    a_sub = a_seg.select(
        block, "a", "L", "seg",
        F.explode(F.sequence(F.greatest(F.col("start") - k, F.lit(1)), F.col("start") + k)).alias("p"),
        "len",
    ).filter(F.col("p") + F.col("len") - 1 <= F.length("a")).select(
        block, "a", "L", "seg", F.substring("a", F.col("p"), F.col("len")).alias("text")
    )
    long_pairs = (
        a_sub.join(b_long, (a_sub[block] == b_long[block]) & (a_sub.L == b_long.lb)
                   & (a_sub.seg == b_long.seg) & (a_sub.text == b_long.text))
        .select(a_sub[block].alias(block), "a", "b")
        .distinct()
    )
    # Short right keys: join on block and a length window.
    b_short = b.filter(F.col("lb") < k + 1).select(block, "b", "lb", F.explode(F.sequence(F.col("lb") - k, F.col("lb") + k)).alias("la"))
    short_pairs = a.join(b_short, [block, "la"]).select(block, "a", "b")
    pairs = long_pairs.unionByName(short_pairs)
    dist = F.levenshtein("a", "b", k)
    return pairs.select(block, "a", "b", dist.alias("distance")).filter(F.col("distance") >= 0)


def first_word(key: F.Column) -> F.Column:
    """The first non-empty space-separated word of a key."""
    return F.element_at(F.filter(F.split(key, " "), lambda w: w != ""), 1)


def fuzzy_link(roster: DataFrame, registry: DataFrame, k: int = 2) -> DataFrame:
    """Distinct (staff_key, registry_key, distance) within edit distance ``k``, blocked by
    the key's first word (the first surname)."""
    def keys(df: DataFrame, name: str) -> DataFrame:
        t = df.select(text.tidy_delimiters(F.col(name)).alias("_n"))
        t = t.select(text.clean_name_key(F.col("_n")).alias("key"))
        t = t.filter(F.col("key").isNotNull() & (F.trim(F.col("key")) != ""))
        return t.distinct().withColumn("block", first_word(F.col("key")))

    s = keys(roster, "prof_name")
    r = keys(registry, "researcher_name")
    pairs = edit_distance_pairs(s, r, "block", "key", k)
    return pairs.select(
        F.col("a").alias("staff_key"), F.col("b").alias("registry_key"), F.col("distance").cast("int")
    )


def presence_flag(c: F.Column, present: str = "No", absent: str = "") -> F.Column:
    """The roster's document column: ``absent`` for a null or empty level, else
    ``present``."""
    return F.when(F.coalesce(c, F.lit("")) == "", F.lit(absent)).otherwise(F.lit(present))


def roster(roster_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Per period, the distinct (professor, CVU, name, registry name, level, end year) of
    the clean-name match, with the document flag, sorted by period and professor."""
    j = match_by_clean_name(roster_df, registry)
    cols = [
        F.col("period").alias("Periodo"),
        F.col("prof_id").alias("Id Profesor"),
        F.col("cvu").alias("CVU"),
        F.col("prof_name").alias("Nombre"),
        F.col("researcher_name").alias("Nombre Padron"),
        F.col("level").alias("Nivel"),
        F.col("valid_until").alias("Fin de vigencia"),
    ]
    d = j.select(*cols).distinct()
    d = d.withColumn("Documento Vigente", presence_flag(F.col("Nivel")))
    return d.orderBy(*[F.col(c).asc_nulls_first() for c in ["Periodo", "Id Profesor", "CVU", "Nombre", "Nombre Padron", "Nivel"]])


# -- jobs ---------------------------------------------------------------------------------


def researcher_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-period roster of staff with their registry entries and document flag."""
    return roster(read_table(spark, data_dir, "staff_roster"), read_table(spark, data_dir, "researcher_registry"))


def registry_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The researcher registry conformed for matching."""
    return conform_registry(read_table(spark, data_dir, "researcher_registry"))


def researcher_match_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows of each period with the registry entries whose clean name matches."""
    return match_by_clean_name(
        read_table(spark, data_dir, "staff_roster"), read_table(spark, data_dir, "researcher_registry")
    )


def researcher_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each staff member of a period has a registry match, and with how many levels."""
    return presence(read_table(spark, data_dir, "staff_roster"), read_table(spark, data_dir, "researcher_registry"))


def name_initials_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster and teaching spellings of one professor whose word initials agree."""
    out = initials_pairs(
        read_table(spark, data_dir, "staff_roster"),
        read_table(spark, data_dir, "teaching_load"),
        "prof_id", "prof_name", "prof_name",
    )
    return out.toDF("prof_id", "roster_name", "teaching_name")


def name_edit_distance_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff names linked to registry names within edit distance 2, blocked by surname."""
    return fuzzy_link(read_table(spark, data_dir, "staff_roster"), read_table(spark, data_dir, "researcher_registry"))


# SQL statements of the registry jobs (DuckDB dialect), used by tests.  ``fold`` stands for
# the accent fold, which DuckDB lacks in this exact form; tests register it as a function.

_TIDY = "replace(replace(regexp_replace({c}, ' {{2,}}', ' ', 'g'), ' ,', ','), ', ', ',')"
_KEY = ("CASE WHEN {c} IS NULL OR regexp_full_match({c}, '\\s*') THEN NULL "
        "ELSE lower_ascii(fold(replace({c}, ',', ' '))) END")

REGISTRY_KEYED_SQL = f"""
SELECT {_TIDY.format(c='cvu')} AS cvu, {_TIDY.format(c='researcher_name')} AS researcher_name,
       {_TIDY.format(c='level')} AS level,
       CASE WHEN regexp_full_match(trim({_TIDY.format(c='valid_until')}), '[0-9]+')
            THEN TRY_CAST(trim({_TIDY.format(c='valid_until')}) AS BIGINT) END AS valid_until,
       {_TIDY.format(c='period')} AS period,
       {_KEY.format(c=_TIDY.format(c='researcher_name'))} AS SNombre
FROM researcher_registry
"""

_ROSTER_SQL = f"""
SELECT prof_id, {_TIDY.format(c='prof_name')} AS prof_name, {_TIDY.format(c='campus')} AS campus,
       {_TIDY.format(c='school')} AS school, {_TIDY.format(c='period')} AS period,
       {_KEY.format(c=_TIDY.format(c='prof_name'))} AS SNombre
FROM staff_roster
"""

RESEARCHER_MATCH_JOINED_SQL = f"""
WITH s AS ({_ROSTER_SQL}), r AS ({REGISTRY_KEYED_SQL})
SELECT s.prof_id, s.prof_name, s.campus, s.school, s.period, s.SNombre,
       r.cvu, r.researcher_name, r.level, r.valid_until
FROM s LEFT JOIN r ON s.period = r.period AND s.SNombre = r.SNombre
"""

RESEARCHER_PRESENCE_SQL = f"""
WITH s AS ({_ROSTER_SQL}), r AS ({REGISTRY_KEYED_SQL})
SELECT s.period, s.prof_id, bool_or(r.SNombre IS NOT NULL) AS matched,
       count(DISTINCT CASE WHEN r.level <> '' THEN r.level END) AS levels
FROM s LEFT JOIN r ON s.period = r.period AND s.SNombre = r.SNombre
GROUP BY s.period, s.prof_id
"""
