"""Correcting reported site ids from the site registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.session import counted_small


def spelling(site: str) -> Column:
    """What all spellings of a site id share: no case, no blanks around it."""
    return F.lower(F.trim(site))


def repair_site_ids(activities: DataFrame, registry: DataFrame) -> DataFrame:
    """``activities`` with registered site ids in place of misspelt ones.

    ``registry`` has location_id.  Two columns are added: reported_site, the id
    as it was, and match: 'exact', 'repaired' (one registered id differs only
    in case and outer blanks), 'missing' (null) or 'unknown' (no such id, or
    several).  Repairing the result again changes no id.

    The decision is taken once per reported id and stored; the activities
    themselves are only joined to these few ids.  They are broadcast, or, if
    there are too many, shuffled on their own, which lets adaptive execution
    split the activities of a site that has far more than others.
    """
    site, columns = "MonitoringLocationIdentifier", activities.columns
    registered = registry.where("location_id IS NOT NULL").select("location_id").distinct()
    unique = registered.groupBy(spelling("location_id").alias("spelling")).agg(
        F.count("*").alias("ids"), F.min("location_id").alias("only_id")
    ).where("ids = 1")
    reported = activities.where(F.col(site).isNotNull()).select(F.col(site).alias("reported_site")).distinct()
    decided = (
        reported.withColumn("spelling", spelling("reported_site"))
        .join(registered.select(F.col("location_id").alias("reported_site"), F.lit(True).alias("known")), "reported_site", "left")
        .join(unique, "spelling", "left")
        .select(
            "reported_site",
            F.when(F.col("known"), "exact").when(F.col("only_id").isNotNull(), "repaired").otherwise("unknown").alias("match"),
            F.when(F.col("known").isNull(), F.col("only_id")).alias("repaired_site"),
        )
    )
    joined = activities.withColumn("reported_site", F.col(site)).join(counted_small(decided), "reported_site", "left")
    return joined.withColumn(site, F.coalesce("repaired_site", site)).select(
        *columns, "reported_site", F.coalesce("match", F.lit("missing")).alias("match")
    )
