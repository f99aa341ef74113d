"""Score every user against every live content.

    score(user, content) = sum over clusters of affinity(cluster, content) / distance(user, cluster)

This is inverse distance weighting: all clusters contribute, and the nearest have the most weight.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscore.functions.columns import round_to_scaled_int
from offerscore.functions.ids import CONTENT_KEYS, OFFER_KEYS, parse_content_id
from offerscore.functions.vectors import inverse_distances, to_list_array
from offerscore.operators.model import ClusterModel
from offerscore.operators.products import RESULT_COLUMN, CentroidProduct
from offerscore.primitives.ordering import add_row_index
from offerscore.primitives.sparse import POSITION_COLUMN
from offerscore.primitives.staging import repartition_by_keys

# Number of decimal places at which scores are published, and therefore compared.
SCORE_DECIMALS = 6


def score_sort_key(score: Column | str = "score") -> Column:
    """Return a sort key on which scores tie if and only if their published values are equal."""
    return round_to_scaled_int(
        F.col(score) if isinstance(score, str) else score, SCORE_DECIMALS
    )


class Scorer:
    """Score user profiles with a model and its cluster affinities, prepared once for reuse.

    ``contents`` has a ``content_id`` column. ``affinity`` has ``content_id``, ``cluster_id`` and
    ``affinity``, and may omit zeros. Columns of the profiles other than ``profile`` pass through.
    """

    def __init__(self, model: ClusterModel, contents: DataFrame, affinity: DataFrame):
        self.model = model
        content_ids = contents.select("content_id", *parse_content_id("content_id"))
        self.contents = add_row_index(content_ids, POSITION_COLUMN)
        indexed_affinity = affinity.join(self.contents.for_join(), "content_id")
        matrix_entries = indexed_affinity.select(
            "cluster_id", POSITION_COLUMN, "affinity"
        )
        self._product = CentroidProduct(model, matrix_entries, self.contents.count)

    def vectors(self, profiles: DataFrame) -> DataFrame:
        """Return one row per user, with a ``scores`` array indexed by content position."""
        return self._product.apply(
            profiles,
            [name for name in profiles.columns if name != "profile"],
            lambda distances: to_list_array(
                inverse_distances(distances.squared) @ distances.values
            ),
            "array<double>",
            _sum_vectors,
        ).withColumnRenamed(RESULT_COLUMN, "scores")

    def score(self, profiles: DataFrame) -> DataFrame:
        """Return one ``score`` per user and content, with ``content_id`` and its key columns."""
        return self._label(_explode_scores(self.vectors(profiles)))

    def score_by_user(self, profiles: DataFrame) -> DataFrame:
        """Return scores partitioned by user, so that ranking or serializing them needs no shuffle.

        Scores are shuffled as arrays before being exploded, which costs eight bytes per score.
        """
        return self._label(
            _explode_scores(repartition_by_keys(self.vectors(profiles), "user_id"))
        )

    def shortlist(self, profiles: DataFrame) -> DataFrame:
        """Return the scores near each user's maximum, including all that tie for the top score."""
        threshold = F.array_max("scores") - 2 * 10**-SCORE_DECIMALS
        scores = _explode_scores(self.vectors(profiles).withColumn("_bar", threshold))
        return self._label(scores.filter(F.col("score") >= F.col("_bar")).drop("_bar"))

    def score_with_tallies(
        self, profiles: DataFrame, event_counts: DataFrame, how: str
    ) -> DataFrame:
        """Return scores with the user's ``clicks`` and ``impressions`` per offer, null if absent.

        Each user's counts are stored in an array aligned with the scores, so an index lookup
        replaces a join against the much larger set of scores. With ``how='inner'``, only users
        with counts for a scored offer are scored; with ``how='left'``, all users are.
        """
        counts_struct = F.struct(POSITION_COLUMN, "clicks", "impressions")
        user_counts = (
            event_counts.join(
                self.contents.select(*OFFER_KEYS, POSITION_COLUMN).for_join(),
                OFFER_KEYS,
            )
            .groupBy("user_id")
            .agg(F.sort_array(F.collect_list(counts_struct)).alias("_tallies"))
        )

        def left_pad_with_nulls(entry: Column, index: Column) -> Column:
            prev_position = F.coalesce(
                F.get("_tallies", index - 1)[POSITION_COLUMN], F.lit(-1)
            )
            padding = F.array_repeat(
                F.lit(None), (entry[POSITION_COLUMN] - prev_position - 1).cast("int")
            )
            return F.concat(padding, F.array(entry))

        users = repartition_by_keys(
            self.vectors(profiles.join(user_counts, "user_id", how)), "user_id"
        )
        aligned = users.withColumn(
            "_tallies", F.flatten(F.transform("_tallies", left_pad_with_nulls))
        )
        scores = _explode_scores(aligned).withColumn(
            "_tally", F.get("_tallies", POSITION_COLUMN)
        )
        return self._label(scores.select("*", "_tally.clicks", "_tally.impressions"))

    def _label(self, scores: DataFrame) -> DataFrame:
        passthrough_cols = [
            name
            for name in scores.columns
            if name != "score" and not name.startswith("_")
        ]
        labelled = scores.join(self.contents.for_join(), POSITION_COLUMN)
        return labelled.select(*passthrough_cols, "content_id", *CONTENT_KEYS, "score")


def to_score_table(scores: DataFrame) -> DataFrame:
    """Convert scores to the storage schema, with all ids cast to strings for the ad server."""
    return scores.select(
        *[F.col(name).cast("string") for name in ["user_id", *CONTENT_KEYS]], "score"
    )


def _explode_scores(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        "*", F.posexplode_outer("scores").alias(POSITION_COLUMN, "score")
    ).drop("scores")


def _sum_vectors(vectors: Column) -> Column:
    def add(acc: Column, vector: Column) -> Column:
        return F.zip_with(acc, vector, lambda x, y: x + y)

    return F.aggregate(F.slice(vectors, 2, F.size(vectors)), vectors[0], add)
