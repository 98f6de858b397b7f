"""The feed's filters applied to the archived posts.

Each filter runs before the de-duplication, so that only the posts it keeps are shuffled, and
the language and box conditions reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators.filters import FEED_BOX, FEED_LANGUAGES, in_box, in_languages
from tagpulse.plans.common import Inputs
from tagpulse.sources.tables import one_row_per_key


def posts_in_languages(spark: SparkSession, data_dir: str, langs: tuple[str, ...] = FEED_LANGUAGES) -> DataFrame:
    """Distinct posts whose lang equals a listed code exactly: ``post_id, lang``."""
    posts = Inputs(spark, data_dir).posts().where(in_languages("lang", langs))
    return one_row_per_key(posts.select("post_id", "lang"), "post_id")


def posts_in_bbox(spark: SparkSession, data_dir: str, box: tuple[float, float, float, float] = FEED_BOX) -> DataFrame:
    """Distinct posts whose point lies in the box, edges included: ``post_id, lon, lat``."""
    posts = Inputs(spark, data_dir).posts().where(in_box("lon", "lat", *box))
    return one_row_per_key(posts.select("post_id", "lon", "lat"), "post_id")


# The same results stated in SQL (DuckDB, over views named after the tables) ------------------

POSTS_IN_LANGUAGES_SQL = "SELECT DISTINCT post_id, lang FROM posts WHERE lang = 'en'"

POSTS_IN_BBOX_SQL = """
SELECT DISTINCT post_id, lon, lat FROM posts
WHERE lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50
"""
