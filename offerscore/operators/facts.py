"""Click-through facts: per user and past content, per user and tag, per cluster and content."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.functions.clicks import (
    ctr,
    has_clicks_and_impressions,
    sum_clicks_and_impressions,
)
from offerscore.functions.ids import CONTENT_KEYS, OFFER_KEYS, content_id
from offerscore.operators.catalog import explode_content_tags
from offerscore.operators.events import Activity, clicked_ctr
from offerscore.primitives.sparse import SparseMatrix
from offerscore.primitives.staging import Measured, checkpoint, repartition_by_keys


def user_content_facts(activity: Activity, contents: Measured) -> SparseMatrix:
    """Build a sparse matrix of users by past contents for offers the user saw and clicked.

    Events have no page id, so an offer on two pages gets the same metrics on both.
    """
    cells = clicked_ctr(activity.clicked).join(
        contents.select(*CONTENT_KEYS).for_join(), OFFER_KEYS
    )
    return SparseMatrix(
        activity.users, contents.rows.select(*CONTENT_KEYS, "offer_tags"), cells
    )


def tag_totals(
    event_counts: DataFrame, contents: Measured, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``clicks``, ``impressions`` and ``ctr`` per user and raw tag over clicked offers.

    An offer's counts are added once per element of each content's tag list, so duplicate tags
    count twice. Untagged contents are grouped under the null tag. ``per`` lists additional key
    columns present in both inputs, such as a run date.
    """
    return _sum_by_tag(_explode_tag_counts(event_counts, contents, per), per)


def user_tag_rates(activity: Activity, contents: Measured) -> SparseMatrix:
    """Build a sparse matrix of users by past contents' raw tags, with entries for clicked tags."""
    tags = explode_content_tags(contents.rows).select("tag").distinct()
    return SparseMatrix(activity.users, tags, tag_totals(activity.clicked, contents))


def tag_rates_by_user(activity: Activity, contents: Measured) -> DataFrame:
    """Return sparse tag rates partitioned by user. Every user has at least a null-tag row."""
    counts = _explode_tag_counts(activity.clicked, contents)
    all_user_counts = activity.users.unionByName(counts, allowMissingColumns=True)
    return _sum_by_tag(repartition_by_keys(all_user_counts, "user_id"))


def cluster_ratios(assignments: DataFrame, facts: SparseMatrix) -> DataFrame:
    """Compute each cluster's totals and ``clicks_ratio`` for past contents its members clicked."""
    members = assignments.select("user_id", "cluster_id")
    return _cluster_totals(facts.cells.join(members, "user_id")).drop("members")


def cluster_ctr_table(assignments: DataFrame, facts: SparseMatrix) -> DataFrame:
    """Return one row per non-empty cluster and past content, zero-filled where nobody clicked.

    Clustered users who are absent from the facts are counted under a null content, whose
    impressions are unknown and therefore null.
    """
    # Add one null-content row per user in the facts, used to count cluster members.
    user_facts = facts.rows.unionByName(facts.cells, allowMissingColumns=True)
    joined = assignments.select("user_id", "cluster_id").join(
        user_facts.withColumn("has_facts", F.lit(True)), "user_id", "left"
    )
    totals = checkpoint(_cluster_totals(joined, "has_facts"))
    with_facts = SparseMatrix(
        totals.filter(F.col("has_facts") & F.isnull("content_id")).select(
            "cluster_id", "members"
        ),
        facts.columns.select(content_id()),
        totals.filter(F.isnotnull("content_id")).drop("members"),
    ).dense(total_impressions=0, total_clicks=0, clicks_ratio=0.0)
    without_facts = totals.filter(F.isnull("has_facts")).fillna(
        0, ["total_clicks", "clicks_ratio"]
    )
    return without_facts.drop("has_facts").unionByName(with_facts)


def _explode_tag_counts(
    event_counts: DataFrame, contents: Measured, per: Sequence[str] = ()
) -> DataFrame:
    catalog = contents.select(*per, *OFFER_KEYS, "offer_tags").for_join()
    joined = event_counts.filter(has_clicks_and_impressions()).join(
        catalog, [*per, *OFFER_KEYS]
    )
    return joined.withColumn("tag", F.explode_outer("offer_tags"))


def _sum_by_tag(counts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    totals = counts.groupBy(*per, "user_id", "tag").agg(*sum_clicks_and_impressions())
    return totals.withColumn("ctr", ctr())


def _cluster_totals(member_facts: DataFrame, *per: str) -> DataFrame:
    totals = member_facts.groupBy("cluster_id", *CONTENT_KEYS, *per).agg(
        F.count("*").alias("members"), *sum_clicks_and_impressions()
    )
    return totals.select(
        "cluster_id",
        content_id(),
        "members",
        F.col("impressions").alias("total_impressions"),
        F.col("clicks").alias("total_clicks"),
        ctr().alias("clicks_ratio"),
        *per,
    )
