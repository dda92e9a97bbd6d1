"""Video crawl jobs: category and uploader rankings, latest crawls and the related-video graph.

``videos`` holds one crawled record per row; a video may be crawled again
later (larger ``age`` and ``views``) or copied exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import RankResult, connected_components, degrees, link_rank, triangle_counts
from tessera.operators.ranking import top_k, top_k_by_avg, top_k_per_group
from tessera.sources.sinks import write_text
from tessera.sources.tables import read_table


def _videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "videos")


def latest_crawls(videos: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One record per video: the latest crawl, with ``columns`` (default: all).

    Largest age, then largest views, then smallest category (null last),
    then largest rate (null last). The choice is a ``min`` over a struct
    whose leading fields encode that order, so it is combined per task
    before the shuffle. Naming the needed ``columns`` keeps the scan from
    reading the others, which a struct would otherwise carry along.
    """
    cols = [c for c in (columns or videos.columns) if c != "video_id"]
    order_key = F.struct(
        (-F.col("age")).alias("k1"),
        (-F.col("views")).alias("k2"),
        F.col("category").isNull().alias("k3"),
        F.col("category").alias("k4"),
        F.col("rate").isNull().alias("k5"),
        (-F.col("rate")).alias("k6"),
        *[F.col(c).alias(c) for c in cols],
    )
    return videos.groupBy("video_id").agg(F.min(order_key).alias("_r")).select(
        "video_id", *[F.col(f"_r.{c}").alias(c) for c in cols]
    )


LATEST_CRAWLS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id
            ORDER BY age DESC, views DESC, category ASC NULLS LAST, rate DESC NULLS LAST) AS rn FROM videos)
WHERE rn = 1
"""


def top_categories(videos: DataFrame, k: int = 5) -> DataFrame:
    """The k categories with the highest mean rate, in ascending order of mean.

    Categories are exact strings and null is a group of its own; a group
    without a non-null rate is not ranked. Means equal to 6 decimal places
    tie and the smaller category wins, null last.
    """
    return top_k_by_avg(videos, "category", "rate", k, name="avg_rating").select("category", "avg_rating")


TOP_CATEGORIES_SQL = """
SELECT * FROM (SELECT category, avg(rate) AS avg_rating FROM videos GROUP BY category HAVING count(rate) > 0
ORDER BY round(avg(rate), 6) DESC, category ASC NULLS LAST LIMIT 5
) ORDER BY round(avg_rating, 6) ASC, category DESC NULLS FIRST
"""


def top_categories_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_categories(_videos(spark, data_dir))


def run_top_categories(spark: SparkSession, data_dir: str, output_dir: str, k: int = 5) -> DataFrame:
    """Write ``category``, a tab, the mean, in ascending order of mean; replaces the folder."""
    result = top_categories(_videos(spark, data_dir), k)
    write_text(
        result, output_dir, "category_tab_mean", mode="overwrite",
        order_by=[F.round("avg_rating", 6).asc(), F.col("category").desc_nulls_first()],
    )
    return result


def category_view_totals(videos: DataFrame) -> DataFrame:
    """Per category over each video's latest crawl: videos, total views, mean rate."""
    return latest_crawls(videos, ["category", "views", "rate"]).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.sum("views").cast("long").alias("total_views"),
        F.avg("rate").alias("avg_rate"),
    )


CATEGORY_VIEW_TOTALS_SQL = f"""
SELECT category, CAST(count(*) AS BIGINT) AS n_videos, CAST(sum(views) AS BIGINT) AS total_views,
       avg(rate) AS avg_rate
FROM ({LATEST_CRAWLS_SQL}) GROUP BY category
"""


def category_view_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_view_totals(_videos(spark, data_dir))


def top_videos_by_views(videos: DataFrame, k: int = 3) -> DataFrame:
    """The k most-viewed videos per category over latest crawls; ties to the smaller id."""
    latest = latest_crawls(videos, ["category", "views"]).where(F.col("category").isNotNull())
    ranked = top_k_per_group(latest, "category", k, [F.col("views").desc(), F.col("video_id").asc()])
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "video_id", "views")


TOP_VIDEOS_BY_VIEWS_SQL = f"""
SELECT category, CAST(rank AS INTEGER) AS rank, video_id, views FROM (
  SELECT category, video_id, views,
         row_number() OVER (PARTITION BY category ORDER BY views DESC, video_id) AS rank
  FROM ({LATEST_CRAWLS_SQL}) WHERE category IS NOT NULL)
WHERE rank <= 3
"""


def top_videos_by_views_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_videos_by_views(_videos(spark, data_dir))


def most_viewed_records(videos: DataFrame, k: int = 10) -> DataFrame:
    """The k most-viewed records under a total order, in ascending order of views."""
    return top_k(
        videos.select("video_id", "age", "category", "views"),
        k,
        "views",
        tie_break=["video_id", "age", "category"],
    )


TOPK_ROWS_SQL = """
SELECT * FROM (SELECT video_id, age, category, views FROM videos
ORDER BY views DESC, video_id, age, category NULLS LAST LIMIT 10
) ORDER BY views ASC, video_id DESC, age DESC, category DESC NULLS FIRST
"""


def topk_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_viewed_records(_videos(spark, data_dir))


def top_uploaders(videos: DataFrame, k: int = 10) -> DataFrame:
    """The k uploaders with the highest mean rate, in ascending order of mean."""
    return top_k_by_avg(videos, "uploader", "rate", k, name="avg_rate").select("uploader", "avg_rate")


TOPK_GROUPS_SQL = """
SELECT * FROM (SELECT uploader, avg(rate) AS avg_rate FROM videos GROUP BY uploader HAVING count(rate) > 0
ORDER BY round(avg(rate), 6) DESC, uploader LIMIT 10
) ORDER BY round(avg_rate, 6) ASC, uploader DESC
"""


def topk_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_uploaders(_videos(spark, data_dir))


def rate_and_category(videos: DataFrame) -> DataFrame:
    """The columns a ranking needs, rate then category, for every record."""
    return videos.select("rate", "category")


PROJECT_COLUMNS_SQL = "SELECT rate, category FROM videos"


def project_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_and_category(_videos(spark, data_dir))


# ---------------------------------------------------------------- related-video graph


def related_graph(videos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes ``[node]`` (distinct video ids) and distinct links ``[src, dst]``.

    A link goes from a video to each id in the related list of any of its
    records, when that id is itself a video and not the same video.
    """
    nodes = videos.select(F.col("video_id").alias("node")).distinct()
    listed = videos.select(F.col("video_id").alias("src"), F.explode("related").alias("dst"))
    links = (
        listed.where(F.col("dst") != F.col("src"))
        .distinct()
        .join(nodes.select(F.col("node").alias("dst")), "dst", "left_semi")
        .select("src", "dst")
    )
    return nodes, links


RELATED_LINKS_SQL = """
WITH nodes AS (SELECT DISTINCT video_id FROM videos),
links AS (
  SELECT DISTINCT src, dst FROM (SELECT video_id AS src, unnest(related) AS dst FROM videos)
  WHERE dst <> src AND dst IN (SELECT video_id FROM nodes)
)
"""


def related_in_degree(videos: DataFrame) -> DataFrame:
    """For every video: distinct videos listing it as related, and distinct videos it lists."""
    nodes, links = related_graph(videos)
    return degrees(nodes, links, node="node").select(
        F.col("node").alias("video_id"), "in_degree", "out_degree"
    )


RELATED_IN_DEGREE_SQL = f"""
{RELATED_LINKS_SQL}
SELECT n.video_id, CAST(coalesce(i.c, 0) AS BIGINT) AS in_degree, CAST(coalesce(o.c, 0) AS BIGINT) AS out_degree
FROM nodes n
LEFT JOIN (SELECT dst, count(*) AS c FROM links GROUP BY dst) i ON i.dst = n.video_id
LEFT JOIN (SELECT src, count(*) AS c FROM links GROUP BY src) o ON o.src = n.video_id
"""


def related_in_degree_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return related_in_degree(_videos(spark, data_dir))


def related_video_rank(videos: DataFrame, tolerance: float = 1e-8) -> RankResult:
    """Stationary link rank over the related-video graph, iterated to convergence."""
    nodes, links = related_graph(videos)
    result = link_rank(nodes, links, node="node", tolerance=tolerance)
    ranks = result.ranks.select(F.col("node").alias("video_id"), "rank")
    return RankResult(ranks, result.iterations, result.change)


def related_video_rank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return related_video_rank(_videos(spark, data_dir)).ranks


def related_components(videos: DataFrame) -> DataFrame:
    """Connected groups of the related-video graph (links in either direction) with their sizes.

    One row per group: ``component`` is its smallest video id and
    ``n_videos`` its number of videos; a video without links is a group of one.
    """
    nodes, links = related_graph(videos)
    labels = connected_components(nodes, links, node="node").labels
    return labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_videos"))


def video_related_components_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return related_components(_videos(spark, data_dir))


def related_triangles(videos: DataFrame) -> DataFrame:
    """How closely each video's related videos are related to each other.

    ``closeness`` is the share of all pairs of a video's neighbours that are neighbours of each other, which tells
    close groups from chance links; null for a video with fewer than two neighbours.
    """
    nodes, links = related_graph(videos)
    n = F.col("n_neighbours")
    closeness = F.when(n >= 2, F.col("n_triangles") / (n * (n - 1) / 2))
    return triangle_counts(nodes, links).withColumnRenamed("node", "video_id").withColumn("closeness", closeness)


RELATED_VIDEO_TRIANGLES_SQL = f"""
{RELATED_LINKS_SQL},
near AS (SELECT src AS a, dst AS b FROM links UNION SELECT dst, src FROM links),
sizes AS (SELECT a, count(*) AS n FROM near GROUP BY a),
closed AS (
  SELECT x.a, count(*) AS t FROM near x JOIN near y ON x.a = y.a AND x.b < y.b
  JOIN near z ON z.a = x.b AND z.b = y.b GROUP BY x.a
)
SELECT v.video_id, CAST(coalesce(s.n, 0) AS BIGINT) AS n_neighbours, CAST(coalesce(c.t, 0) AS BIGINT) AS n_triangles,
  CASE WHEN s.n >= 2 THEN coalesce(c.t, 0) / (s.n * (s.n - 1) / 2) END AS closeness
FROM nodes v LEFT JOIN sizes s ON s.a = v.video_id LEFT JOIN closed c ON c.a = v.video_id
"""


def related_video_triangles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return related_triangles(_videos(spark, data_dir))
