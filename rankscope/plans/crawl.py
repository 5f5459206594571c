"""Jobs over landed crawl responses and search terms.

Each job takes a session and the folder that holds the landed tables and
returns a lazy DataFrame (jobs that must write a table do so and return its
report).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankscope.operators import crawl as C
from rankscope.operators import terms as TM
from rankscope.session import new_output_dir
from rankscope.sources.tables import read_table


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_responses")


def _resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.resolved_requests(_responses(spark, data_dir))


def _ranked(resolved: DataFrame) -> DataFrame:
    return C.rank_hits(C.assemble_search_pages(resolved))


def resolve_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested page of a crawl run: first counted success and outcome."""
    return C.resolve_attempts(_responses(spark, data_dir))


def assemble_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenated search hits per run and query."""
    return C.assemble_search_pages(_resolved(spark, data_dir))


def rank_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search rank per run and query."""
    return _ranked(_resolved(spark, data_dir))


def fetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked products of each run that still need a detail fetch."""
    resolved = _resolved(spark, data_dir)
    return C.fetch_worklist(_ranked(resolved), resolved)


def attach_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked hits with the product body of the same run."""
    resolved = _resolved(spark, data_dir)
    return C.attach_products(_ranked(resolved), resolved)


def assemble_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review list per run and product, capped at 200."""
    return C.assemble_reviews(_resolved(spark, data_dir))


def attach_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled reviews fanned out to every ranked hit of their product."""
    resolved = _resolved(spark, data_dir)
    return C.attach_reviews(_ranked(resolved), C.assemble_reviews(resolved))


def publisher_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publisher payload per run, query and distinct publisher of the hits."""
    responses = _responses(spark, data_dir)
    hits = C.assemble_search_pages(C.resolved_requests(responses))
    return C.publisher_snapshot(hits, responses)


def crawl_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request outcomes, attempts and failure share per run and kind."""
    responses = _responses(spark, data_dir)
    return C.crawl_failure_rates(C.resolve_attempts(responses), responses)


def normalize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised search terms."""
    return TM.normalize_terms(read_table(spark, data_dir, "search_terms"))


def search_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request keys of the wanted search terms."""
    return TM.search_keys(read_table(spark, data_dir, "search_terms"))


def sync_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the stored term set equal the wanted list; report each term.

    The new stored table is written to a fresh folder under the shared
    folder; the report of actions is returned.
    """
    synced = TM.sync_terms(read_table(spark, data_dir, "search_terms"))
    out = new_output_dir(spark, "search_terms")
    TM.stored_after_sync(synced).write.mode("errorifexists").parquet(out)
    return synced


def crawl_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review aggregates of every ranked product, straight from landed
    responses: rank hits, attach assembled reviews, aggregate."""
    from rankscope.operators.reviews import review_features

    resolved = _resolved(spark, data_dir)
    attached = C.attach_reviews(_ranked(resolved), C.assemble_reviews(resolved))
    return review_features(attached)
