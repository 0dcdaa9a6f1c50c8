"""Consolidation of a workbook corpus: group files by name family and layout, then union
each multi-file group sheet by sheet, without filler rows.

Steps, each a DataFrame operator over the long ``cells`` table:

1. :func:`file_families` - family name from the file name (period and campus code dropped).
2. :func:`layout_signatures` - per family, the abbreviated headers of its first file.
3. :func:`similar_layouts` - signatures that are similar enough, through an index of rare
   tokens; :func:`similarity_edges` lists the families that have them.
4. :func:`layout_groups` - connected components of that graph (label propagation).
5. :func:`group_manifest` - which files join a group, which are single-file discards.
6. :func:`unified_headers` - the union of header names per group and sheet.
7. :func:`column_profiles`, :func:`vacuous_row_split` - filler detection.
8. :func:`consolidated_cells` - kept cells placed under the unified headers.

Signatures, edges and groups are one row per family, so they stay small however many
cells the corpus holds; the cell-level steps are joins and aggregates keyed by file,
sheet and row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.functions import cells as cellf
from sheetwise.functions import text
from sheetwise.operators import sheets
from sheetwise.operators.components import connected_components
from sheetwise.operators.sheets import ROW_KEY, SHEET_KEY
from sheetwise.session import saved_side

# Minimum mean header overlap for two layouts to merge.
SIMILARITY_THRESHOLD = 0.8
# Status labels of the group manifest.
INCLUDED = "Incluido"
DISCARDED = "Descartado"


# -- 1. families ----------------------------------------------------------------------------

def file_name(path: Column) -> Column:
    """The part of a path after the last ``/``."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def family_name(name: Column) -> Column:
    """Family of a workbook file name, counted in bytes.

    A name of 9 bytes or fewer is the family, extension included.  Otherwise the last
    extension is dropped; then, if the stem is longer than 5 bytes and its third byte from
    the end is ``-`` (a ``YY-YY`` period), drop 5 bytes, trailing underscores, 3 more bytes
    (the campus code) and trailing underscores again.  A step that leaves nothing keeps the
    stem."""
    has_dot = F.instr(name, ".") > 0
    stem = F.when(has_dot, F.regexp_replace(name, r"\.[^.]*$", "")).otherwise(name)
    n = F.octet_length(stem)
    period = (n > 5) & (stem.cast("binary").substr(n - 2, F.lit(1)) == F.lit(bytearray(b"-")))

    def left(name: Column, drop: int) -> Column:
        """The name without its last bytes, which may cut a character in two."""
        return name.cast("binary").substr(F.lit(1), F.greatest(F.octet_length(name) - drop, F.lit(0))).cast("string")

    def tidy(name: Column) -> Column:
        """Valid text without trailing underscores; part of a character becomes U+FFFD."""
        return F.regexp_replace(F.make_valid_utf8(name), "_+$", "")

    # A name that ends in part of a character has no underscore to drop before the next cut.
    cut2 = tidy(F.when(F.is_valid_utf8(left(stem, 5)), left(tidy(left(stem, 5)), 3)).otherwise(left(stem, 8)))
    reduced = F.when(cut2 == "", stem).otherwise(cut2)
    return F.when(F.octet_length(name) <= 9, name).when(period, reduced).otherwise(stem)


def file_families(cells: DataFrame) -> DataFrame:
    """``(path, family)`` for every distinct path, plus the path's ``file_ord``."""
    paths = cells.groupBy("path").agg(F.min("file_ord").alias("file_ord"))
    return paths.select("path", family_name(file_name(F.col("path"))).alias("family"), "file_ord")


# -- 2. signatures --------------------------------------------------------------------------

def header_token(s: Column) -> Column:
    """Abbreviation of a text header: the first alphabetic character, lowercased, of each of
    its first three words, with U+0000 for a word without one.  A text cell without a
    value counts as empty text."""
    ws = F.slice(text.words(text.unicode_trim(F.coalesce(s, F.lit("")))), 1, 3)
    first_alpha = F.transform(ws, lambda w: F.regexp_extract(w, r"(\p{IsAlphabetic})", 1))
    chars = F.transform(
        first_alpha, lambda c: F.when(c == "", F.lit("\u0000")).otherwise(text.char_lower(c))
    )
    return F.array_join(chars, "")


def layout_signatures(cells: DataFrame, families: DataFrame | None = None) -> DataFrame:
    """``(family, path, sheet_pos, sheet, tokens)``: for each family's first file (lowest
    ``file_ord``, then path), each content sheet with a text header row, its header tokens
    in column order.  ``sheet_pos`` ranks the sheets that have one."""
    fam = families if families is not None else file_families(cells)
    first = fam.groupBy("family").agg(F.min(F.struct("file_ord", "path")).alias("f")).select(
        "family", F.col("f.path").alias("path")
    )
    # Names are judged once per sheet: a filter on an aggregate's result stays above it.
    content = (
        cells.groupBy(*SHEET_KEY, "sheet").agg(F.max("n_sheets").alias("n_sheets")).join(first, "path")
        .filter(sheets.signature_sheet(F.col("sheet"), F.col("n_sheets"))).select("family", *SHEET_KEY, "sheet")
    )
    texts = sheets.non_marker(cells).filter(F.col("kind") == "string").select(*SHEET_KEY, "row_idx", "col_idx", "s").join(
        content.select(*SHEET_KEY), SHEET_KEY, "left_semi")
    anchor = texts.filter((F.col("col_idx") == 0) & F.col("s").rlike(text.NOT_BLANK)).groupBy(*SHEET_KEY).agg(F.min("row_idx").alias("row_idx"))
    toks = texts.join(anchor, ROW_KEY).groupBy(*SHEET_KEY).agg(
        F.array_sort(F.collect_list(F.struct("col_idx", header_token(F.col("s")).alias("t")))).alias("ts"))
    sig = content.join(toks, SHEET_KEY)
    w = Window.partitionBy("family").orderBy("sheet_idx")
    return sig.select(
        "family", "path",
        (F.row_number().over(w) - 1).cast("int").alias("sheet_pos"),
        "sheet",
        F.col("ts.t").alias("tokens"),
    )


def family_signatures(families: DataFrame, signatures: DataFrame) -> DataFrame:
    """``(family, n, sig)``: each family's list of token lists in sheet order; families
    without content sheets have an empty list."""
    per = signatures.groupBy("family").agg(
        F.array_sort(F.collect_list(F.struct("sheet_pos", "tokens"))).alias("s")
    )
    fams = families.select("family").distinct()
    j = fams.join(per, "family", "left")
    sig = F.coalesce(F.transform("s", lambda x: x["tokens"]), F.array().cast("array<array<string>>"))
    return j.select("family", F.size(sig).alias("n"), sig.alias("sig"))


# -- 3. edges -------------------------------------------------------------------------------

def _pair_score(x: Column, y: Column) -> Column:
    """Mean over sheet positions of ``1 - diff / max(len)`` (1 when both lists are empty),
    summed in order; diff counts entries of the longer list (``y`` at equal lengths),
    duplicates included, that are absent from the other."""
    def pos_score(a: Column, b: Column) -> Column:
        longer = F.when(F.size(a) > F.size(b), a).otherwise(b)
        shorter = F.when(F.size(a) > F.size(b), b).otherwise(a)
        diff = F.size(F.filter(longer, lambda e: ~F.array_contains(shorter, e)))
        m = F.greatest(F.size(a), F.size(b))
        return F.when(m == 0, F.lit(1.0)).otherwise(F.lit(1.0) - diff.cast("double") / m.cast("double"))

    scores = F.zip_with(x, y, pos_score)
    total = F.aggregate(scores, F.lit(0.0), lambda acc, v: acc + v)
    return total / F.size(x).cast("double")


def distinct_layouts(family_sigs: DataFrame) -> DataFrame:
    """``(layout, n, sig)``: every signature once, named by the first family that has it."""
    return family_sigs.groupBy("n", "sig").agg(F.min("family").alias("layout")).select("layout", "n", "sig")


def _layout_tokens(layouts: DataFrame) -> DataFrame:
    """``(layout, n, pos, size, tok, copies)``: the distinct tokens of every sheet position, with
    the length of its token list.  An empty list has one null token."""
    lists = layouts.select("layout", "n", F.posexplode("sig").alias("pos", "toks"))
    return lists.select(
        "layout", "n", "pos", F.size("toks").alias("size"), "toks", F.explode_outer(F.array_distinct("toks")).alias("tok"),
    ).select("layout", "n", "pos", "size", "tok", F.size(F.filter("toks", lambda t: t == F.col("tok"))).alias("copies"))


def layout_candidates(layouts: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """``(a, b)`` with ``a < b``: every pair of ``distinct_layouts`` that may reach the
    threshold, found through an index of rare tokens.

    Somewhere a pair must score at least its mean.  There the longer list finds all but a small
    share of its entries in the shorter one, so among its rarest tokens, taken until they make up
    more than that share, one is common to both.  Only these few are looked up; a header that
    every layout has joins nothing.  Positions where both lists are empty score without a
    token, so layouts that have such a position are also paired by it."""
    tokens = _layout_tokens(layouts)
    key = ["n", "pos", "tok"]
    known = tokens.filter(F.col("tok").isNotNull())
    counts = known.groupBy(*key).agg(F.count("*").alias("holders")).filter("holders > 1")
    rarest = Window.partitionBy("layout", "pos").orderBy(F.coalesce("holders", F.lit(1)), "tok").rowsBetween(Window.unboundedPreceding, -1)
    looked_up = (
        known.join(counts, key, "left").withColumn("before", F.coalesce(F.sum("copies").over(rarest), F.lit(0)))
        .filter((F.col("before") <= (1 - threshold) * F.col("size") + 1e-9) & F.col("holders").isNotNull())
        .select(*key, F.col("layout").alias("x"), F.col("size").alias("longer"))
    )
    shared = looked_up.join(known, key).filter(F.col("longer") >= F.col("size")).select("x", F.col("layout").alias("y"))
    empty = tokens.filter(F.col("tok").isNull())
    blank = empty.select("n", "pos", F.col("layout").alias("x")).join(empty.select("n", "pos", F.col("layout").alias("y")), ["n", "pos"]).select("x", "y")
    return shared.unionByName(blank).filter("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def similar_layouts(layouts: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """``(a, b, score)`` with ``a < b``: different signatures with equal sheet counts whose
    score, in either order, is at or above ``threshold``."""
    x, y = (layouts.select(F.col("layout").alias(k), F.col("sig").alias(f"sig_{k}")) for k in "ab")
    one, other = F.col("sig_a"), F.col("sig_b")
    return layout_candidates(layouts, threshold).join(x, "a").join(y, "b").select(
        "a", "b", F.greatest(_pair_score(one, other), _pair_score(other, one)).alias("score")).filter(F.col("score") >= threshold)


def layout_links(family_sigs: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """``(family_a, family_b)``: enough links to join all families of similar layouts.  Families
    with equal signatures are linked to the first of them only, so links grow with families."""
    layouts = distinct_layouts(family_sigs)
    same = family_sigs.join(layouts.select("n", "sig", "layout"), ["n", "sig"]).filter(F.col("family") != F.col("layout"))
    return same.select(F.col("layout").alias("family_a"), F.col("family").alias("family_b")).unionByName(
        similar_layouts(layouts, threshold).select(F.col("a").alias("family_a"), F.col("b").alias("family_b")))


def similarity_edges(family_sigs: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """``(family_a, family_b, score)`` with ``family_a < family_b``, for reports: every pair
    of families with equal signatures (score 1) or similar ones."""
    layouts = distinct_layouts(family_sigs)
    members = family_sigs.join(layouts, ["n", "sig"]).select("layout", "family")
    pairs = similar_layouts(layouts, threshold).unionByName(layouts.select(F.col("layout").alias("a"), F.col("layout").alias("b"), F.lit(1.0).alias("score")))
    x, y = (members.select(F.col("layout").alias(k), F.col("family").alias(f"family_{k}")) for k in "ab")
    expanded = pairs.join(x, "a").join(y, "b").filter((F.col("a") != F.col("b")) | (F.col("family_a") < F.col("family_b")))
    return expanded.select(F.least("family_a", "family_b").alias("family_a"), F.greatest("family_a", "family_b").alias("family_b"), "score")


# -- 4. groups ------------------------------------------------------------------------------

def layout_groups(spark: SparkSession, families: DataFrame, edges: DataFrame) -> DataFrame:
    """``(path, family, group)``: the group is the longest family name (in bytes) of the
    family's component, ties going to the alphabetically smallest."""
    nodes = families.select(F.col("family").alias("node"))
    e = edges.select(F.col("family_a").alias("src"), F.col("family_b").alias("dst"))
    linked = connected_components(spark, e)
    labels = nodes.distinct().join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("label"))
    names = labels.groupBy("label").agg(
        F.min(F.struct((-F.octet_length("node")).alias("len"), F.col("node").alias("name"))).alias("g")
    ).select("label", F.col("g.name").alias("group"))
    fam_group = labels.join(names, "label").select(F.col("node").alias("family"), "group")
    return families.join(fam_group, "family").select("path", "family", "group", "file_ord")


def group_manifest(groups: DataFrame) -> DataFrame:
    """``(Grupo, Estatus, Nombre, Ruta)``: a file is included when its group has more than
    one file, else discarded."""
    sizes = groups.groupBy("group").agg(F.count_distinct("path").alias("_n"))
    j = groups.join(sizes, "group")
    return j.select(
        F.col("group").alias("Grupo"),
        F.when(F.col("_n") > 1, F.lit(INCLUDED)).otherwise(F.lit(DISCARDED)).alias("Estatus"),
        file_name(F.col("path")).alias("Nombre"),
        F.col("path").alias("Ruta"),
    )


# -- 5. headers and profiles ----------------------------------------------------------------

def sheet_key(sheet: Column) -> Column:
    """Sheets of a group match by name after squishing white space and lowercasing."""
    return F.lower(text.squish(sheet))


def header_key(header: Column) -> Column:
    """Headers are one header when equal after squishing and lowercasing."""
    return F.lower(text.squish(header))


def included_sheets(cells: DataFrame, groups: DataFrame, manifest: DataFrame) -> DataFrame:
    """``(path, sheet_idx, sheet, file_ord, group, sheet_key)``: the output sheets of files
    in included groups, one row per sheet.  Rules and keys are computed once per sheet,
    not once per cell, and the grouping keys keep the aggregate a hash aggregate."""
    inc = manifest.filter(F.col("Estatus") == INCLUDED).select(F.col("Ruta").alias("path"))
    g = groups.select("path", "group").join(inc, "path", "left_semi")
    return (
        cells.groupBy("path", "sheet_idx", "sheet").agg(F.min("file_ord").alias("file_ord"))
        .join(g, "path")
        .filter(sheets.output_sheet(F.col("sheet")))
        .select("path", "sheet_idx", "sheet", "file_ord", "group", sheet_key(F.col("sheet")).alias("sheet_key"))
    )


def included_cells(cells: DataFrame, inc_sheets: DataFrame) -> DataFrame:
    """Cells of the included output sheets, with ``group`` and ``sheet_key``."""
    return cells.join(inc_sheets.select("path", "sheet_idx", "group", "sheet_key"), ["path", "sheet_idx"])


def unified_headers(inc_cells: DataFrame, inc_sheets: DataFrame) -> DataFrame:
    """``(group, sheet, position, header)``: the union of header names of each group's
    matched sheets, first spelling and first position (by file, then column) winning.
    Blank headers are dropped."""
    hc = sheets.header_cells(inc_cells.drop("group", "sheet_key"))
    meta = inc_cells.select("path", "group").distinct()
    hc = hc.join(meta, "path").withColumn("sheet_key", sheet_key(F.col("sheet")))
    hc = hc.withColumn("hkey", header_key(F.col("header"))).filter(F.col("hkey").isNotNull() & (F.col("hkey") != ""))
    first = hc.groupBy("group", "sheet_key", "hkey").agg(
        F.min(F.struct("file_ord", "col_idx", "path", "sheet_idx", "header")).alias("f")
    )
    w = Window.partitionBy("group", "sheet_key").orderBy(
        F.col("f.file_ord"), F.col("f.col_idx"), F.col("f.path"), F.col("f.sheet_idx")
    )
    names = display_sheet_names(inc_sheets)
    return (
        first.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
        .join(names, ["group", "sheet_key"])
        .select("group", "sheet", "position", F.col("f.header").alias("header"), "sheet_key", "hkey")
    )


def display_sheet_names(inc_sheets: DataFrame) -> DataFrame:
    """``(group, sheet_key, sheet)``: the spelling with the lowest (file_ord, sheet_idx),
    from the one-row-per-sheet table."""
    return (
        inc_sheets.groupBy("group", "sheet_key")
        .agg(F.min(F.struct("file_ord", "sheet_idx", "path", "sheet")).alias("m"))
        .select("group", "sheet_key", F.col("m.sheet").alias("sheet"))
    )


def column_profiles(cells: DataFrame) -> DataFrame:
    """``(path, sheet_idx, col_idx, filled, always_filled, single_valued)`` for every header
    column.  Data rows are the anchored rows after the header row; a missing cell and a
    bool, datetime or error cell count as the empty text when judging single values.

    One pass over the cells.  A column's normal forms are not kept: it has one form if the lowest
    and the highest of two hashes agree, which partial aggregates can merge.  The corpus is
    sparse, so missing cells are accounted for by comparing ``filled`` with the number of data
    rows, which is the ``filled`` of column 0."""
    marked = sheets.marked(cells)
    is_data = F.col("anchored") & (F.col("row_idx") > F.col("header_row"))
    data = marked.filter(is_data | (F.col("row_idx") == F.col("header_row"))).withColumn("norm", F.when(is_data, cellf.normal_form()))
    forms = {"h": F.xxhash64("norm"), "c": F.crc32(F.col("norm").cast("binary"))}
    stats = data.groupBy(*SHEET_KEY, "col_idx").agg(
        F.max(F.col("row_idx") == F.col("header_row")).alias("has_header"),
        F.count("norm").alias("filled"),
        F.coalesce(F.max(F.col("norm") == ""), F.lit(False)).alias("has_empty"),
        *(side(F.when(is_data, form)).alias(f"{name}_{side.__name__}") for name, form in forms.items() for side in (F.min, F.max)),
    )
    one_form = (F.col("h_min") == F.col("h_max")) & (F.col("c_min") == F.col("c_max"))
    n = F.max(F.when(F.col("col_idx") == 0, F.col("filled"))).over(Window.partitionBy(*SHEET_KEY))
    single = (
        F.when(F.col("filled") == 0, F.lit(True))
        .when(F.col("filled") < F.col("n_rows"), one_form & F.col("has_empty"))
        .otherwise(one_form)
    )
    return stats.withColumn("n_rows", n).filter("has_header").select(
        *SHEET_KEY, "col_idx", "filled", (F.col("filled") == F.col("n_rows")).alias("always_filled"), single.alias("single_valued"))


def vacuous_row_split(inc_cells: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(path, sheet_idx, row_idx, discarded)`` for every data row of the included sheets:
    discarded when every header column of the row is vacuous (empty, zero, blank or ``0``
    text, ``#DIV/0!`` text, or in a constant template column)."""
    base = inc_cells.drop("group", "sheet_key")
    dc = sheets.data_cells(base)
    prof = profiles.select(
        "path", "sheet_idx", "col_idx",
        (F.col("single_valued") & F.col("always_filled") & (F.col("filled") != 1)).alias("constant"),
    )
    j = dc.join(saved_side(prof, "column-profiles"), ["path", "sheet_idx", "col_idx"])
    vac = F.coalesce(cellf.vacuous_content(), F.lit(True)) | F.col("constant")
    return j.groupBy(*ROW_KEY).agg((~F.max(~vac)).alias("discarded"))


def consolidated_cells(inc_cells: DataFrame, unified: DataFrame, split: DataFrame) -> DataFrame:
    """Kept cells of each group's matched sheets, placed at the unified position of their
    column's header.  Cells under a blank or missing header are dropped; kinds and values
    are copied unchanged."""
    base = inc_cells.drop("group", "sheet_key")
    sheet = inc_cells.select(*SHEET_KEY, "group", "sheet_key").distinct()
    places = sheets.header_cells(base).select(*SHEET_KEY, "col_idx", header_key(F.col("header")).alias("hkey")).join(sheet, SHEET_KEY).join(
        unified.select("group", "sheet_key", "hkey", "position", "sheet"), ["group", "sheet_key", "hkey"]
    ).select(*SHEET_KEY, "col_idx", "group", "sheet", "position")
    # Data rows are kept unless listed: the discarded ones are the shorter list.
    discarded = saved_side(split.filter("discarded").select(*ROW_KEY), "discarded-rows")
    out = sheets.data_cells(inc_cells).join(discarded, ROW_KEY, "left_anti").drop("group", "sheet").join(
        saved_side(places, "column-places"), [*SHEET_KEY, "col_idx"])
    return out.select("group", "sheet", "path", "row_idx", "position", "kind", "s", "i", "n", "b", "file_ord")
