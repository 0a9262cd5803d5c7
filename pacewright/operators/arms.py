"""Bandit arms (the ``main:sub`` template pairs that campaigns can send) and the pooled key."""

from pyspark.sql import DataFrame

from pacewright.operators.frames import aggregate

POOLED_ID = "ALL"
IS_POOLED = f"template_id = '{POOLED_ID}'"
IS_ARM = f"template_id <> '{POOLED_ID}'"

# Ids of the models a log row trains. A null or literal ALL template counts once, as pooled.
TRAINED_MODEL_IDS = (
    f"if({IS_ARM}, array(template_id, '{POOLED_ID}'), array('{POOLED_ID}'))"
)

_LIVE_VARIANT = 0


def explode_arms(
    catalog: DataFrame, *keep_columns: str, variant: int = _LIVE_VARIANT
) -> DataFrame:
    """Explode catalog rows into one ``template_id`` per main/sub pair, plus ``keep_columns``.

    List items are used as is, including empty strings, and a null list yields no arms. Rows are
    deduplicated before exploding, but an arm shared by different lists still appears once for each.
    """
    return (
        catalog.filter(f"id = {variant}")
        .select(*keep_columns, "main_template_infor", "sub_template_infor")
        .distinct()
        .selectExpr(
            "*", "explode(array_distinct(split(main_template_infor, ','))) AS main"
        )
        .selectExpr(
            "*", "explode(array_distinct(split(sub_template_infor, ','))) AS sub"
        )
        .selectExpr(*keep_columns, "concat(main, ':', sub) AS template_id")
    )


def listed_arms(catalog: DataFrame) -> DataFrame:
    """Return the distinct arms of each catalog version, across all campaigns."""
    return explode_arms(catalog, "ts").distinct()


def list_model_keys(catalog_version: DataFrame) -> DataFrame:
    """Return one catalog version's model keys: its arms plus ``ALL``, which is always included."""
    pooled = catalog_version.sparkSession.sql(f"SELECT '{POOLED_ID}' AS template_id")
    return explode_arms(catalog_version).unionByName(pooled).distinct()


def build_arm_inventory(catalog: DataFrame) -> DataFrame:
    """Return each version's arms and ``ALL``, with the number of campaigns that list them."""
    listings = explode_arms(catalog, "ts", "job_id").selectExpr(
        "ts", "job_id", f"explode({TRAINED_MODEL_IDS}) AS template_id"
    )
    pooled_rows = catalog.selectExpr(
        "ts", "bigint(NULL) AS job_id", f"'{POOLED_ID}' AS template_id"
    )
    return aggregate(
        listings.unionByName(pooled_rows),
        ["ts", "template_id"],
        "count(DISTINCT job_id) AS n_jobs",
    )


def split_arm_ids(df: DataFrame) -> DataFrame:
    """Split ``template_id`` on its first colon into ``main`` and ``sub``; drop rows without one."""
    return df.filter("contains(template_id, ':')").selectExpr(
        "*",
        "substring_index(template_id, ':', 1) AS main",
        "substr(template_id, instr(template_id, ':') + 1) AS sub",
    )
