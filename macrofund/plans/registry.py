"""Change tracking across registry snapshots, since the registry table holds only current state.

The input is cleaned registry lines. Lines with the same `received_at` form a snapshot, and each
snapshot is deduplicated to the last line per fund.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, struct, when

from macrofund.operators.dedupe import keep_last

TRACKED_COLUMNS = ("sit", "gestor", "classe")


def diff_latest_snapshot(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return funds that are new, absent or changed (status, manager, class) in the latest snapshot."""
    latest_lines = lines.filter(
        col("received_at") == lines.agg(F.max("received_at")).scalar()
    )
    snapshot = keep_last(
        latest_lines.dropna(subset="cnpj_fundo"), ["cnpj_fundo"], "line_id"
    )
    old = registry.select("cnpj_fundo", struct(*TRACKED_COLUMNS).alias("old"))
    new = snapshot.select("cnpj_fundo", struct(*TRACKED_COLUMNS).alias("new"))
    change_type = (
        when(col("old").isNull(), "new")
        .when(col("new").isNull(), "absent")
        .otherwise("changed")
    )
    diff_columns = [
        col(side)[name].alias(f"{side}_{name}")
        for name in TRACKED_COLUMNS
        for side in ("old", "new")
    ]
    return (
        old.join(new, "cnpj_fundo", "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select("cnpj_fundo", change_type.alias("change_type"), *diff_columns)
    )


def build_scd2_history(lines: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each fund's status, manager and class.

    A fund's absence from a snapshot does not close its current version. Lines are deduplicated
    first, so each fund's window partition has at most one row per snapshot.
    """
    snapshots = keep_last(
        lines.dropna(subset="cnpj_fundo"), ["cnpj_fundo", "received_at"], "line_id"
    )
    fund_window = Window.partitionBy("cnpj_fundo").orderBy("received_at")
    state = struct(*TRACKED_COLUMNS)
    versions = snapshots.withColumn(
        "is_new", ~state.eqNullSafe(lag(state).over(fund_window))
    )
    return versions.filter("is_new").select(
        "cnpj_fundo",
        col("received_at").alias("valid_from"),
        lead("received_at").over(fund_window).alias("valid_to"),
        *TRACKED_COLUMNS,
    )
