"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.sources.workspace import run_folder, write_and_read


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and
    ``b``); a component is named by its smallest node.

    Each round points every node to its smallest neighbour, follows two such
    pointers and replaces nodes by where they lead. Links inside a group
    vanish, so few rounds are needed even for long chains.
    """
    folder = run_folder(links.sparkSession, "components")
    links = write_and_read(links.filter("a != b").distinct(), f"{folder}/links")
    both = lambda t: t.select("a", "b").union(t.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = both(links).select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))
    rounds = 0
    while not links.isEmpty():
        rounds += 1
        nearest = both(links).groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to"))
        nearest = write_and_read(nearest, f"{folder}/nearest_{rounds}")
        onward = nearest.select(F.col("a").alias("to"), F.col("to").alias("next"))
        leads = write_and_read(nearest.join(onward, "to").select("a", F.col("next").alias("to")), f"{folder}/leads_{rounds}")
        labels = write_and_read(
            labels.join(leads.withColumnRenamed("a", "component"), "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")
            ),
            f"{folder}/labels_{rounds}",
        )
        to_b = leads.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        links = write_and_read(
            links.join(leads, "a").join(to_b, "b").select(F.col("to").alias("a"), F.col("to_b").alias("b"))
            .filter("a != b").distinct(),
            f"{folder}/links_{rounds}",
        )
    return labels
