"""Text that a site repeats across its pages, such as menus and footers.

A line is part of a host's template if enough of the host's pages have it. As every
template line is on at least a certain share of the pages, a host can have no more
than so many times its pages' average number of lines; its template is therefore small
enough to travel to its pages, in copies, so that the pages of a large host are
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages that must have a line, and one in how many of the host's pages.
MIN_PAGES = 3
ONE_IN = 10
#: Parts into which every host's pages are dealt.
PARTS = 32


def template_lines(pages: DataFrame) -> DataFrame:
    """``(host, line, pages)``: each host's template, from ``pages (host, lines)``. Pages without a host have none."""
    known = pages.where(F.col("host").isNotNull())
    sizes = known.groupBy("host").agg(F.count(F.lit(1)).alias("all_pages"))
    counts = known.select("host", F.explode(F.array_distinct("lines")).alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("pages"))
    frequent = counts.where(F.col("pages") >= MIN_PAGES).join(sizes, "host")
    return frequent.where(F.col("pages") * ONE_IN >= F.col("all_pages")).select("host", "line", "pages")


def without_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """``pages`` with the ``lines`` that aren't in their host's template as ``own_lines``."""
    part = F.pmod(F.xxhash64("src_file"), F.lit(PARTS)).cast("int")
    copies = (templates.groupBy("host").agg(F.collect_list("line").alias("_template"))
              .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))))
    joined = pages.withColumn("_part", part).join(copies, ["host", "_part"], "left")
    own = F.when(F.col("_template").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda line: ~F.array_contains("_template", line)))
    return joined.withColumn("own_lines", own).drop("_part", "_template")
