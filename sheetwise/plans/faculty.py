"""Faculty indicator jobs: teaching load enriched with class languages, postgraduate
degrees, HR-area and country lookups, and the list of staff trained to teach in another
language; then distinct-professor headcounts, hours and ratios per institution (campus) and
academic group.

*Full-time* (PTC) means a contract type that is not null and not exactly ``Asignatura``
(hourly staff).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sheetwise.functions import text
from sheetwise.operators import link
from sheetwise.session import scratch_path
from sheetwise.sources.tables import read_table

GROUP_KEYS = ["campus", "acad_group"]
HOURLY_CONTRACT = "Asignatura"
# Group code whose members are refined by the detailed HR-area code (health sciences).
REFINED_GROUP = "CSAL"
UNKNOWN_CODE = "OTRO"
# Country codes that count as Europe or USA for the doctorate indicator.
EU_USA = ["USA", "UE"]
ENGLISH = "INGLES"
DOCTOR = "octor"

ENRICHED_COLUMNS = [
    "prof_id", "class_id", "course_id", "prof_name", "campus", "acad_group", "hr_area",
    "hr_area_code", "weekly_hours", "contract_type", "last_degree", "language", "place", "degree",
]


def full_time(contract: Column) -> Column:
    return contract.isNotNull() & (contract != F.lit(HOURLY_CONTRACT))


def conform_teaching(teaching: DataFrame, *more: Column) -> DataFrame:
    """Teaching rows with class and course ids read as unsigned integers."""
    return teaching.select(
        "prof_id",
        text.unsigned_long("class_id").alias("class_id"),
        text.unsigned_long("course_id").alias("course_id"),
        "prof_name", "campus", "acad_group", "hr_area", "weekly_hours", "contract_type", "last_degree", *more,
    )


def with_group(teaching: DataFrame, code_lookups: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Adds the HR area's code and refines the academic group by it.  The observation counts
    areas without a code."""
    areas = link.lookup_table(code_lookups, "areas")
    coded = link.lookup_with_default(teaching, "hr_area", areas, "hr_area_code", UNKNOWN_CODE, observation=observation)
    return coded.withColumn("acad_group", link.refine_category(F.col("acad_group"), F.col("hr_area_code"), REFINED_GROUP))


def with_place_code(degrees: DataFrame, code_lookups: DataFrame) -> DataFrame:
    """Adds ``place_code``, the country code of a degree's place."""
    return link.lookup_with_default(degrees, "place", link.lookup_table(code_lookups, "paises"), "place_code", UNKNOWN_CODE, on_null="")


def teaching_ids_conformed_table(teaching: DataFrame) -> DataFrame:
    """``(prof_id, class_id, course_id, bad_ids)``: ids conformed, and whether either one
    failed to convert."""
    t = conform_teaching(teaching)
    return t.select(
        "prof_id", "class_id", "course_id",
        (F.col("class_id").isNull() | F.col("course_id").isNull()).alias("bad_ids"),
    )


def enrich_teaching(
    teaching: DataFrame,
    languages: DataFrame,
    degrees: DataFrame,
    code_lookups: DataFrame,
) -> DataFrame:
    """Teaching rows left-joined to class languages on (professor, class, course) and to
    degrees on professor, with the HR area and degree place recoded through the lookups and
    the refined group applied."""
    t = conform_teaching(teaching)
    lang = languages.select(
        text.unsigned_long("prof_id").alias("l_prof"),
        text.unsigned_long("class_id").alias("l_class"),
        text.unsigned_long("course_id").alias("l_course"),
        "language",
    )
    deg = degrees.select(text.unsigned_long("prof_id").alias("d_prof"), "place", "degree")
    j = (
        t.join(
            lang,
            (t.prof_id == lang.l_prof) & (t.class_id == lang.l_class) & (t.course_id == lang.l_course),
            "left",
        )
        .join(deg, F.col("prof_id") == F.col("d_prof"), "left")
        .drop("l_prof", "l_class", "l_course", "d_prof")
    )
    j = with_place_code(with_group(j, code_lookups), code_lookups)
    return j.withColumn("place", F.col("place_code")).select(*ENRICHED_COLUMNS)


HEADCOUNT_MEASURES = ["total", "ptc", "ptc_own_area", "ptc_doctors", "doctors_eu_usa", "teach_english"]


def professor_measures(
    teaching: DataFrame, languages: DataFrame, degrees: DataFrame, code_lookups: DataFrame, order: Column | None = None,
) -> DataFrame:
    """One row per (campus, academic group, professor): a flag for every headcount, and with
    ``order``, which says what row is first, the hours of the first row and of the first
    full-time row, and the professor's abbreviated name keys.

    Languages and degrees are reduced to one flag per class and per professor before they are
    joined, and degrees meet professors, not their classes, so no join repeats a row."""
    ft, place = full_time(F.col("contract_type")), F.col("place_code")
    english = languages.filter(F.col("language").contains(ENGLISH)).select(
        *(text.unsigned_long(c).alias(c) for c in ("prof_id", "class_id", "course_id")), F.lit(True).alias("english")).distinct()
    abroad = with_place_code(degrees.filter(F.col("degree").contains(DOCTOR)), code_lookups).filter(place.isin(*EU_USA)).select(
        text.unsigned_long("prof_id").alias("prof_id"), F.lit(True).alias("doctor_abroad")).distinct()
    rows = with_group(conform_teaching(teaching, *([order.alias("_ord")] if order is not None else [])), code_lookups).join(
        english, ["prof_id", "class_id", "course_id"], "left")
    flags = {
        "ptc": ft,
        "ptc_own_area": ft & (F.col("acad_group") == F.col("hr_area_code")),
        "ptc_doctors": ft & F.col("last_degree").contains(DOCTOR),
        "teach_english": F.col("english"),
        "ptc_english": ft & F.col("english"),
    }
    found = [F.max(F.coalesce(flag, F.lit(False))).alias(name) for name, flag in flags.items()]
    if order is not None:
        rows = link.with_abbreviated_key(rows, "prof_name")
        first_ft = F.min_by(F.when(ft, F.col("weekly_hours")), F.when(ft, F.col("_ord")))
        found += [F.min_by("weekly_hours", "_ord").alias("hours_total"), first_ft.alias("hours_ptc"),
                  F.collect_set("name_key").alias("keys"), F.collect_set(F.when(ft, F.col("name_key"))).alias("ptc_keys")]
    return rows.groupBy(*GROUP_KEYS, "prof_id").agg(*found).join(abroad, "prof_id", "left").withColumns(
        {"total": F.lit(True), "doctors_eu_usa": F.coalesce("doctor_abroad", F.lit(False))}).drop("doctor_abroad")


def headcounts(professors: DataFrame, *more: Column) -> DataFrame:
    """Professors per group, from ``professor_measures``: total, full-time, full-time in their own
    area, full-time doctors, doctors from Europe or USA, and professors teaching in English."""
    return professors.groupBy(*GROUP_KEYS).agg(*(F.count_if(name).alias(name) for name in HEADCOUNT_MEASURES), *more)


def trained_link(teaching: DataFrame, trained: DataFrame) -> DataFrame:
    """``(prof_id, name_key, language)``: professors whose abbreviated name key equals that
    of a trained-staff row, with that row's language.  Both sides are reduced to distinct
    keys first; the join fans out only as far as the answer itself."""
    t = link.with_abbreviated_key(teaching.select("prof_id", "prof_name"), "prof_name")
    t = t.filter(F.col("name_key").isNotNull()).select("prof_id", "name_key").distinct()
    return t.join(trained_keys(trained), "name_key").select("prof_id", "name_key", "language")


# Output columns of the indicator report, in order.
KPI_COLUMNS = [
    "Institución",
    "Grupo Académico",
    "Total profesores que imparten clases en la Escuela o Facultad",
    "PTC que imparten clases en la Escuela o Facultad",
    "PTC que pertenecen a la Escuela o Facultad y dan clases",
    "PTC de otras áreas que dan clases en la Escuela o Facultad",
    "% PTC",
    "% hrs impartidas por PTC",
    "% PTC con doctorado",
    "% PTC con doctorados en Europa y USA",
    "% PTC imparten clases en inglés",
    "% PTC capacitados para impartir clases en inglés",
    "PTC Doctores",
    "Doctorados en Europa Y USA",
    "Profesores que imparten clases en inglés",
    "PTC capacitados para impartir clases en inglés",
    "Horas PTC",
    "Horas Totales",
]


def trained_keys(trained: DataFrame) -> DataFrame:
    """Distinct ``(name_key, language)`` of the trained-staff list."""
    s = link.with_parts_key(trained, "given_names", "paternal_surname", "maternal_surname")
    return s.filter(F.col("name_key").isNotNull()).select("name_key", "language").distinct()


def faculty_indicators(professors: DataFrame, trained: DataFrame, corrected: bool = False) -> DataFrame:
    """The eighteen indicators per (campus, academic group), sorted by both, nulls as 0, from
    ``professor_measures`` with an order.

    The trained-staff list is linked to professors by abbreviated name key; indicator 16 counts
    the distinct non-blank languages so linked, per group.

    By default three indicators keep their long-standing definitions: the English-teaching
    share repeats the full-time share, doctors from Europe or USA are counted whether or not
    they are full-time, and the trained count counts languages.  With ``corrected`` they
    follow their labels: full-time professors teaching in English over full-time
    professors, full-time doctors from Europe or USA, and full-time professors linked to a
    non-blank trained language.

    Ratios are fractions; a division by zero gives null, which the final fill makes 0.
    Hours count each professor once per group: the first row's weekly hours (and the first
    full-time row's for the full-time total)."""
    counts = headcounts(
        professors, F.sum("hours_total").alias("hours_total"), F.sum("hours_ptc").alias("hours_ptc"), F.count_if("ptc_english").alias("ptc_english"),
        F.count_if(F.col("ptc") & F.col("doctors_eu_usa")).alias("ptc_doctors_eu_usa"))
    if corrected:
        counts = counts.withColumn("doctors_eu_usa", F.col("ptc_doctors_eu_usa"))
    linked = professors.select(*GROUP_KEYS, "prof_id", F.explode("ptc_keys" if corrected else "keys").alias("name_key")).join(
        trained_keys(trained).filter(F.length(F.trim(F.col("language"))) > 0), "name_key")
    langs = linked.groupBy(*GROUP_KEYS).agg(F.count_distinct("prof_id" if corrected else "language").alias("trained_languages"))
    # Group keys are nullable; the join must match null to null.
    k = (
        counts.alias("c").join(langs.alias("l"), [F.col(f"c.{g}").eqNullSafe(F.col(f"l.{g}")) for g in GROUP_KEYS], "left")
        .select("c.*", "l.trained_languages")
    )

    def ratio(a: str, b: str) -> Column:
        return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))

    out = k.select(
        F.col("campus").alias(KPI_COLUMNS[0]),
        F.col("acad_group").alias(KPI_COLUMNS[1]),
        F.col("total").alias(KPI_COLUMNS[2]),
        F.col("ptc").alias(KPI_COLUMNS[3]),
        F.col("ptc_own_area").alias(KPI_COLUMNS[4]),
        (F.col("ptc") - F.col("ptc_own_area")).alias(KPI_COLUMNS[5]),
        ratio("ptc", "total").alias(KPI_COLUMNS[6]),
        ratio("hours_ptc", "hours_total").alias(KPI_COLUMNS[7]),
        ratio("ptc_doctors", "ptc").alias(KPI_COLUMNS[8]),
        ratio("doctors_eu_usa", "ptc_doctors").alias(KPI_COLUMNS[9]),
        # By default as the report has always defined it: the full-time share again.
        (ratio("ptc_english", "ptc") if corrected else ratio("ptc", "total")).alias(KPI_COLUMNS[10]),
        ratio("trained_languages", "ptc").alias(KPI_COLUMNS[11]),
        F.col("ptc_doctors").alias(KPI_COLUMNS[12]),
        F.col("doctors_eu_usa").alias(KPI_COLUMNS[13]),
        F.col("teach_english").alias(KPI_COLUMNS[14]),
        F.col("trained_languages").alias(KPI_COLUMNS[15]),
        F.col("hours_ptc").alias(KPI_COLUMNS[16]),
        F.col("hours_total").alias(KPI_COLUMNS[17]),
    )
    numeric = KPI_COLUMNS[2:]
    return out.na.fill(0, subset=numeric).orderBy(
        F.col(KPI_COLUMNS[0]).asc_nulls_first(), F.col(KPI_COLUMNS[1]).asc_nulls_first()
    )


# -- jobs ---------------------------------------------------------------------------------

def _tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in ("teaching_load", "class_languages", "staff_degrees", "code_lookups")]


def faculty_teaching_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teaching rows joined to class languages and degrees, with lookups applied."""
    return enrich_teaching(*_tables(spark, data_dir))


def faculty_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct professor counts per campus and academic group."""
    return headcounts(professor_measures(*_tables(spark, data_dir)))


def trained_staff_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Professors linked to the trained-staff list by abbreviated name."""
    return trained_link(read_table(spark, data_dir, "teaching_load"), read_table(spark, data_dir, "trained_staff"))


def faculty_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The faculty indicator report, one row per campus and academic group."""
    first = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return faculty_indicators(professor_measures(*_tables(spark, data_dir), first), read_table(spark, data_dir, "trained_staff"))


def save_coded_teaching(teaching: DataFrame, code_lookups: DataFrame, folder: str) -> dict[str, int]:
    """Write teaching rows with their HR area code and refined group to a fresh folder, and return
    how many ``rows`` there are and how many ``misses``, counted by the job that writes them."""
    counts = Observation()
    with_group(conform_teaching(teaching), code_lookups, counts).write.parquet(folder)
    return counts.get


def area_code_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """HR areas of the teaching table that the area lookup does not know."""
    areas = link.lookup_table(read_table(spark, data_dir, "code_lookups"), "areas")
    return link.lookup_misses(read_table(spark, data_dir, "teaching_load"), "hr_area", areas)


def country_code_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree places that the country lookup does not know (recoded as OTRO)."""
    countries = link.lookup_table(read_table(spark, data_dir, "code_lookups"), "paises")
    return link.lookup_misses(read_table(spark, data_dir, "staff_degrees"), "place", countries)


def teaching_ids_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teaching ids as unsigned integers, flagging rows whose ids do not convert.

    The flagged rows are also written, with their original text, to a quarantine folder
    under the shared checkpoint folder for owners to repair."""
    teaching = read_table(spark, data_dir, "teaching_load")
    quarantine = teaching.filter(
        text.unsigned_long("class_id").isNull() | text.unsigned_long("course_id").isNull()
    )
    quarantine.write.parquet(scratch_path(spark, "teaching-id-quarantine"))
    return teaching_ids_conformed_table(teaching)


# SQL statements of the faculty jobs (DuckDB dialect), used by tests.

_UNSIGNED = "CASE WHEN regexp_full_match(trim({c}), '[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"

_LOOKUPS_SQL = """
lk AS (SELECT lookup_name, array_to_string(regexp_split_to_array(trim(clave, ' ' || chr(9) || chr(10) || chr(13)), '[ \\t\\n\\r]+'), ' ') AS key,
              arg_max(array_to_string(regexp_split_to_array(trim(valor, ' ' || chr(9) || chr(10) || chr(13)), '[ \\t\\n\\r]+'), ' '), row_no) AS value
       FROM code_lookups GROUP BY ALL)
"""

AREA_CODE_MISSES_SQL = f"""
WITH {_LOOKUPS_SQL}
SELECT hr_area, count(*) AS rows FROM teaching_load
WHERE hr_area IS NOT NULL AND hr_area NOT IN (SELECT key FROM lk WHERE lookup_name = 'areas')
GROUP BY hr_area
"""

COUNTRY_CODE_MISSES_SQL = f"""
WITH {_LOOKUPS_SQL}
SELECT place, count(*) AS rows FROM staff_degrees
WHERE place IS NOT NULL AND place NOT IN (SELECT key FROM lk WHERE lookup_name = 'paises')
GROUP BY place
"""

TEACHING_IDS_CONFORMED_SQL = f"""
SELECT prof_id, {_UNSIGNED.format(c='class_id')} AS class_id, {_UNSIGNED.format(c='course_id')} AS course_id,
       ({_UNSIGNED.format(c='class_id')}) IS NULL OR ({_UNSIGNED.format(c='course_id')}) IS NULL AS bad_ids
FROM teaching_load
"""

FACULTY_TEACHING_ENRICHED_SQL = f"""
WITH {_LOOKUPS_SQL},
t AS (SELECT prof_id, {_UNSIGNED.format(c='class_id')} AS class_id, {_UNSIGNED.format(c='course_id')} AS course_id,
             prof_name, campus, acad_group, hr_area, weekly_hours, contract_type, last_degree FROM teaching_load),
l AS (SELECT {_UNSIGNED.format(c='prof_id')} AS p, {_UNSIGNED.format(c='class_id')} AS c,
             {_UNSIGNED.format(c='course_id')} AS k, language FROM class_languages),
d AS (SELECT {_UNSIGNED.format(c='prof_id')} AS p, place, degree FROM staff_degrees),
j AS (SELECT t.*, l.language, d.place, d.degree,
             coalesce(a.value, 'OTRO') AS hr_area_code,
             CASE WHEN d.place IS NULL THEN '' ELSE coalesce(pa.value, 'OTRO') END AS place_code
      FROM t LEFT JOIN l ON t.prof_id = l.p AND t.class_id = l.c AND t.course_id = l.k
             LEFT JOIN d ON t.prof_id = d.p
             LEFT JOIN (SELECT * FROM lk WHERE lookup_name = 'areas') a ON t.hr_area = a.key
             LEFT JOIN (SELECT * FROM lk WHERE lookup_name = 'paises') pa ON d.place = pa.key)
SELECT prof_id, class_id, course_id, prof_name, campus,
       CASE WHEN acad_group = 'CSAL' AND starts_with(hr_area_code, 'CSAL') THEN hr_area_code ELSE acad_group END AS acad_group,
       hr_area, hr_area_code, weekly_hours, contract_type, last_degree, language, place_code AS place, degree
FROM j
"""

FACULTY_HEADCOUNTS_SQL = f"""
WITH e AS ({FACULTY_TEACHING_ENRICHED_SQL}),
f AS (SELECT *, contract_type IS NOT NULL AND contract_type <> 'Asignatura' AS ft FROM e)
SELECT campus, acad_group,
  count(DISTINCT prof_id) AS total,
  count(DISTINCT CASE WHEN ft THEN prof_id END) AS ptc,
  count(DISTINCT CASE WHEN ft AND acad_group = hr_area_code THEN prof_id END) AS ptc_own_area,
  count(DISTINCT CASE WHEN ft AND contains(last_degree, 'octor') THEN prof_id END) AS ptc_doctors,
  count(DISTINCT CASE WHEN contains(degree, 'octor') AND place IN ('USA', 'UE') THEN prof_id END) AS doctors_eu_usa,
  count(DISTINCT CASE WHEN contains(language, 'INGLES') THEN prof_id END) AS teach_english
FROM f GROUP BY campus, acad_group
"""
