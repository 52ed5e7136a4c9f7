"""Link the cohort to organisation and deprivation lookups.

Each admission gets its hospital's name, trust and country from the
organisation lookup, and a deprivation quintile from the index of each
nation where its home small area is listed.  The three national indices use
different scales, so they are first put on one quintile scale (1 = most
deprived).  After linkage the personal identifiers are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.numeric import coarsen_rank
from wardlight.operators.keys import surrogate_key
from wardlight.operators.linkage import join_lookup, reconcile_attribute, unmatched_keys
from wardlight.operators.windows import rank_buckets
from wardlight.plans.cohort import cohort_from_source
from wardlight.sources.readers import read_table
from wardlight.session import scratch_path
from wardlight.sources.sinks import snapshot_table

COUNTRIES = ["England", "Wales", "Scotland"]
QUINTILE_COLUMNS = {c: f"{c.lower()}_quintile" for c in COUNTRIES}


def area_quintiles(england: DataFrame, wales: DataFrame, scotland: DataFrame) -> DataFrame:
    """``(country, area_code, quintile)`` for every area of the three lookups.

    England's deciles are paired into quintiles; Wales supplies quintiles;
    Scotland's ranks are split into five near-equal buckets of consecutive
    areas (ties broken by area code), areas without a rank left out.
    """
    eng = england.select(
        F.lit("England").alias("country"), "area_code",
        coarsen_rank(F.col("imd_decile"), 10, 5).alias("quintile"),
    )
    wal = wales.select(
        F.lit("Wales").alias("country"), "area_code",
        F.when(F.col("wimd_quintile").between(1, 5), F.col("wimd_quintile")).alias("quintile"),
    )
    sco = rank_buckets(
        scotland.select("area_code", "simd_rank"), "simd_rank", "area_code", 5, "quintile"
    ).select(F.lit("Scotland").alias("country"), "area_code", "quintile")
    return eng.unionByName(wal).unionByName(sco)


def area_quintiles_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return area_quintiles(
        read_table(spark, source_dir, "england_areas"),
        read_table(spark, source_dir, "wales_areas"),
        read_table(spark, source_dir, "scotland_areas"),
    )


def area_quintiles_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """One common deprivation quintile per small area of each nation."""
    return area_quintiles_from_source(spark, source_dir)


def link_organisation(cohort: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Add hospital name, trust and country; the entered trust code is kept apart."""
    lookup = hospitals.select("hospital_code", "hospital_name", "trust_code", "trust_name",
                              "country")
    return join_lookup(cohort.withColumnRenamed("trust_code", "entered_trust_code"),
                       lookup, "hospital_code")


def link_deprivation(cohort: DataFrame, quintiles: DataFrame) -> DataFrame:
    """Add one quintile column per nation, NULL where the area is not listed there."""
    out = cohort
    for country, column in QUINTILE_COLUMNS.items():
        lookup = quintiles.where(F.col("country") == country).select(
            F.col("area_code").alias(f"_{column}_area"), F.col("quintile").alias(column)
        )
        out = join_lookup(out, lookup, "area_code", f"_{column}_area")
    return out


def enrich(cohort: DataFrame, hospitals: DataFrame, quintiles: DataFrame,
           drop_identifiers: bool = True) -> DataFrame:
    """Cohort with organisation and deprivation attributes.

    With ``drop_identifiers`` the patient identifier and home area code are
    removed once linkage is done.
    """
    out = link_deprivation(link_organisation(cohort, hospitals), quintiles)
    if drop_identifiers:
        out = out.drop("patient_id", "area_code")
    return out


def enriched_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich(
        cohort_from_source(spark, source_dir),
        read_table(spark, source_dir, "hospitals"),
        area_quintiles_from_source(spark, source_dir),
    )


ENRICHED_COLUMNS = [
    "record_id", "hospital_code", "hospital_name", "trust_code", "trust_name", "country",
    "entered_trust_code", "england_quintile", "wales_quintile", "scotland_quintile",
]


def enrich_cohort_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort admissions with organisation and deprivation attributes, de-identified."""
    return enriched_from_source(spark, source_dir).select(*ENRICHED_COLUMNS)


def unmatched_keys_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospital and area codes of cohort admissions that match no lookup."""
    cohort = cohort_from_source(spark, source_dir)
    hospitals = unmatched_keys(cohort, "hospital_code",
                               [read_table(spark, source_dir, "hospitals")])
    areas = unmatched_keys(
        cohort, "area_code",
        [read_table(spark, source_dir, t) for t in
         ["england_areas", "wales_areas", "scotland_areas"]],
    )
    return hospitals.select(F.lit("hospital").alias("lookup"), "value", "n").unionByName(
        areas.select(F.lit("area").alias("lookup"), "value", "n")
    )


def trust_mismatches_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospitals whose entered trust code disagrees with the organisation lookup."""
    cohort = cohort_from_source(spark, source_dir).select("hospital_code", "trust_code")
    linked = link_organisation(cohort, read_table(spark, source_dir, "hospitals"))
    return reconcile_attribute(
        linked.where(F.col("hospital_name").isNotNull()),
        "hospital_code", "entered_trust_code", "trust_code",
    ).select("hospital_code", "entered_trust_code",
             F.col("trust_code").alias("lookup_trust_code"), "n")


def _stored_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched admissions as kept in the stored analysis table.

    The analysis table holds exactly the enriched rows (derived measures only
    add columns), so reading it avoids repeating the lookup joins and the
    area ranking.
    """
    from wardlight.plans.measures import analysis_from_source

    return analysis_from_source(spark, source_dir)


def area_match_by_country_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions with and without a quintile from each index, per hospital country."""
    enriched = _stored_enrichment(spark, source_dir)
    aggs = []
    for country, column in QUINTILE_COLUMNS.items():
        aggs += [F.count(column).alias(f"m_{country}"),
                 F.count_if(F.col(column).isNull()).alias(f"u_{country}")]
    per_country = enriched.groupBy("country").agg(*aggs)
    rows = [F.struct(F.lit(c).alias("index"), F.col(f"m_{c}").alias("matched"),
                     F.col(f"u_{c}").alias("unmatched")) for c in COUNTRIES]
    return per_country.select("country", F.inline(F.array(*rows)))


def cohort_counts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort admissions for the whole audit, each country and each hospital."""
    from wardlight.operators.summaries import unit_counts

    enriched = _stored_enrichment(spark, source_dir)
    return unit_counts(enriched, ("all", "country", "hospital"), [], country_nulls=True)


def surrogate_keys(cohort: DataFrame, mapping_root: str | None = None) -> DataFrame:
    """Give each record and patient identifier a dense 64-bit key.

    When ``mapping_root`` is given, the identifier-to-key tables are kept
    there (``record_keys`` and ``patient_keys``).
    """
    ids = cohort.select("record_id", "patient_id")
    with_record, record_map = surrogate_key(ids, "record_id", "record_key")
    with_both, patient_map = surrogate_key(with_record, "patient_id", "patient_key")
    if mapping_root:
        snapshot_table(record_map, f"{mapping_root}/record_keys")
        snapshot_table(patient_map, f"{mapping_root}/patient_keys")
    return with_both.select("record_id", "patient_id", "record_key", "patient_key")


def surrogate_keys_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """New integer keys for records and patients, with the mapping kept as tables."""
    return surrogate_keys(cohort_from_source(spark, source_dir), scratch_path(spark, "keys"))
