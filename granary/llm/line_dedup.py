"""Removal of boilerplate lines, found by the number of distinct sites they stand on.

A HyperLogLog sketch of its sites is kept for each line and merged by
aggregation.  Only lines whose estimate is too close to the threshold get an
exact distinct count.

A copied document spreads its own sentences over many sites too.  Near-duplicates
therefore have one vote together: a line is boilerplate if it stands on many sites
and also in as many documents that are no copies of each other.  Pages that share
a long notice but differ otherwise each have their vote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.config import checkpoint_root
from granary.llm.simhash import components, fingerprints

# A line on so many distinct sites, and in so many different documents, is boilerplate.
MIN_SITES = 5

# Documents are copies of each other if the fingerprints of their shingles of so
# many words differ in so many bits at most.
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Sketches have 2 to this power registers, which gives the relative error below.
LOG_REGISTERS = 8
RELATIVE_ERROR = 1.04 / 2 ** (LOG_REGISTERS / 2)

# Tasks over which the occurrences of one line are spread.
LINE_PARTS = 64

# A line is compared without the white space around it.
_LINE_HASH = r"xxhash64(trim(BOTH ' \t\r' FROM line))"


def line_sites(docs: DataFrame, site: str) -> DataFrame:
    """``(row, doc_id, site, fingerprint, lines)``: each document's distinct lines."""
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        # Sketches pass over empty strings, so no site may be one.
        F.coalesce(F.concat(F.lit("="), F.col(site).cast("string")), F.lit("none")).alias("site"),
        fingerprints(F.col("text"), SHINGLE_WORDS).alias("fingerprint"),
        F.expr(
            r"""array_distinct(transform(
                filter(split(text, '\n'), line -> line rlike r'\S'),
                line -> """ + _LINE_HASH + "))"
        ).alias("lines"),
    )


def widespread_lines(occurrences: DataFrame, min_sites: int) -> DataFrame:
    """``line`` of all lines that stand on at least ``min_sites`` distinct sites."""
    margin = 3 * RELATIVE_ERROR
    estimates = (
        occurrences.groupBy("line")
        .agg(F.hll_sketch_agg("site", LOG_REGISTERS).alias("sites"))
        .select("line", F.hll_sketch_estimate("sites").alias("sites"))
        .where(F.col("sites") >= F.lit(min_sites / (1 + margin)))
        .checkpoint()
    )
    certain = F.col("sites") > F.lit(min_sites / (1 - margin))
    # Sites are made distinct before the join, so that a very common line brings one
    # row for each site and not one for each document.
    sites = occurrences.select("line", "site").distinct()
    counted = (
        on_lines(sites, estimates.where(~certain).select("line"), "site")
        .groupBy("line")
        .agg(F.count("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return estimates.where(certain).select("line").union(counted.select("line"))


def on_lines(occurrences: DataFrame, lines: DataFrame, dealt_by: str = "row") -> DataFrame:
    """The occurrences of the given lines.

    Each line is repeated for every part, so that the occurrences of a very common
    line are spread over as many tasks.
    """
    parts = F.sequence(F.lit(0), F.lit(LINE_PARTS - 1))
    return (
        occurrences.withColumn("part", F.pmod(F.xxhash64(dealt_by), F.lit(LINE_PARTS)).cast("int"))
        .join(lines.withColumn("part", F.explode(parts)), ["line", "part"])
        .drop("part")
    )


def boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``(doc_id, line)``: the hashed boilerplate lines of each document."""
    checkpoint_root(docs.sparkSession)
    pages = line_sites(docs, site).checkpoint()
    occurrences = pages.select("row", "doc_id", "site", "fingerprint", F.explode("lines").alias("line"))
    spread = on_lines(occurrences, widespread_lines(occurrences, min_sites)).checkpoint()
    copies = components(pages.select(F.col("row").alias("doc_id"), "fingerprint"), MAX_DISTANCE)
    # Equal copies are made one before the join, however many there are.
    votes = (
        spread.select("line", "fingerprint")
        .distinct()
        .join(copies, "fingerprint")
        .select("line", F.col("component_id").cast("string").alias("site"))
    )
    confirmed = widespread_lines(votes, min_sites)
    return on_lines(spread, confirmed).select("doc_id", "line").distinct()


def remove_boilerplate(
    docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES, may_empty: bool = True
) -> DataFrame:
    """``docs`` without boilerplate lines, and ``n_removed``, the lines that went.

    A document of nothing but boilerplate is left with an empty text, or whole if not
    ``may_empty``.  NULL texts stay NULL, blank lines are kept, and a NULL site
    counts as one site.  Rows without ``doc_id`` are treated like one document's.
    Repeated rows are each returned.  A column of ``docs`` named ``n_removed`` is
    replaced.
    """
    found = (
        boilerplate(docs, site, min_sites)
        .groupBy(F.col("doc_id").alias("_doc_id"))
        .agg(F.collect_list("line").alias("_boilerplate"))
    )
    n_lines = F.size(F.split("text", "\n"))
    kept = F.expr(
        r"filter(split(text, '\n'), line -> NOT array_contains(_boilerplate, " + _LINE_HASH + "))"
    )
    changed = F.expr(r"exists(_kept, line -> line rlike r'\S')")
    if may_empty:
        changed = F.size("_kept") < n_lines
    changed = F.coalesce(changed, F.lit(False))
    columns = [c for c in docs.columns if c != "n_removed"]
    return (
        docs.join(found, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left")
        .withColumn("_kept", F.when(F.col("_boilerplate").isNotNull(), kept))
        .withColumn("n_removed", F.when(changed, n_lines - F.size("_kept")).otherwise(0))
        .withColumn("text", F.when(changed, F.array_join("_kept", "\n")).otherwise(F.col("text")))
        .select(*columns, "n_removed")
    )
