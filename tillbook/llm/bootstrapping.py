"""Confidence propagation from seed instances over a bipartite graph of patterns and instances.

Following Agichtein and Gravano, "Snowball: Extracting Relations from Large Plain-Text Collections"
(DL 2000), patterns are scored by the instances they extract, and instances by the patterns that
extract them. Each distinct instance counts once, so duplicate documents can't inflate a pattern's
reliability.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tillbook.llm.workspace import stored
from tillbook.operators.joins import lookup_join
from tillbook.operators.unions import union_by_name

# Decimal sums are deterministic regardless of row order.
CONFIDENCE_TYPE = "decimal(7,6)"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and limits for confidence propagation.

    Attributes:
        min_confidence: minimum mean instance confidence for a pattern to be used for extraction.
            Unknown instances count as 0, and the denominator is smoothed by adding 1 to penalize
            patterns with little evidence.
        min_support: minimum number of known instances a pattern must also have.
        decay: factor applied to the best pattern's confidence to score a discovered instance.
            Attenuates long inference chains to limit semantic drift.
        rounds: maximum number of iterations of alternating pattern and instance scoring.
    """

    min_confidence: float = 0.7
    min_support: int = 3
    decay: float = 0.9
    rounds: int = 4

    def __post_init__(self):
        if self.rounds < 1 or not 0 < self.decay <= 1:
            raise ValueError(
                "bootstrapping needs a round or more, and a decay above 0 and up to 1"
            )

    def discover(
        self, edges: DataFrame, seeds: DataFrame, *neutral_edges: DataFrame
    ) -> DataFrame:
        """Return each non-seed `instance` extracted by a reliable pattern.

        `edges` must hold distinct (`pattern`, `instance`) pairs, and all inputs must be
        materialized. Instances in `neutral_edges` can be extracted but don't affect pattern scores.
        The result includes each instance's `confidence` and best `pattern`; ties go to the pattern
        that sorts last.
        """
        pattern_counts = edges.groupBy("pattern").agg(count("*").alias("instances"))
        pattern_counts = stored(
            pattern_counts.filter(col("instances") >= self.min_support)
        )
        edges = lookup_join(edges, pattern_counts, ["pattern"], spread_by=["instance"])
        seed_scores = seeds.select(
            "instance", lit(1).cast(CONFIDENCE_TYPE).alias("confidence")
        )
        edges = stored(
            lookup_join(edges, seed_scores, ["instance"], "left", spread_by=["pattern"])
        )
        seed_edges = edges.filter(col("confidence").isNotNull())
        unknown_edges = edges.filter(col("confidence").isNull()).drop("confidence")

        known = seed_edges
        candidates = union_by_name([unknown_edges, *neutral_edges])
        total = None
        for _ in range(self.rounds):
            discovered = stored(
                self._extracted(candidates, stored(self._reliable_patterns(known)))
            )
            # Confidences never decrease, so an unchanged sum means the scores have converged.
            previous_total, (total,) = (
                total,
                discovered.agg(F.sum("confidence")).first(),
            )
            if total == previous_total:
                break
            inferred = discovered.select("instance", "confidence")
            inferred = lookup_join(
                unknown_edges, inferred, ["instance"], spread_by=["pattern"]
            )
            known = union_by_name([seed_edges, inferred])
        return discovered

    def _reliable_patterns(self, known_edges: DataFrame) -> DataFrame:
        confidence = (F.sum("confidence") / (F.max("instances") + 1)).cast(
            CONFIDENCE_TYPE
        )
        return (
            known_edges.groupBy("pattern")
            .agg(count("*").alias("support"), confidence.alias("reliability"))
            .filter(col("support") >= self.min_support)
            .filter(col("reliability") >= self.min_confidence)
            .drop("support")
        )

    def _extracted(self, candidates: DataFrame, patterns: DataFrame) -> DataFrame:
        confidence = (col("best.reliability") * self.decay).cast(CONFIDENCE_TYPE)
        return (
            lookup_join(candidates, patterns, ["pattern"], spread_by=["instance"])
            .groupBy("instance")
            .agg(F.max(struct("reliability", "pattern")).alias("best"))
            .select("instance", confidence.alias("confidence"), "best.pattern")
        )
