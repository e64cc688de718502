"""Entry points of the newsletter picks, digests and subscriber requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import newsletter, subscriptions
from marquee.plans.models import Models
from marquee.sources import storage
from marquee.sources.tables import Source
from marquee.session import new_run_folder, work_root


def _marts(spark: SparkSession, source_dir: str) -> tuple[Source, DataFrame, DataFrame]:
    """Source tables plus the two small marts the picks read, checkpointed.

    Every pick reads the films in release and the buzz-versus-critics mart;
    checkpointing them (into the session's shared checkpoint folder) keeps
    each pick's plan from rebuilding them from Bronze.
    """
    work_root(spark)
    src = Source(spark, source_dir)
    m = Models(src)
    return (src, m.mart_film_lifecycle_current.checkpoint(eager=True),
            m.mart_buzz_vs_critics.checkpoint(eager=True))


def main_pick(spark: SparkSession, source_dir: str, genre: str | None = None) -> DataFrame:
    _, current, gap = _marts(spark, source_dir)
    return newsletter.main_pick(newsletter.candidates(current, gap), genre)


def leaving_soon_pick(spark: SparkSession, source_dir: str) -> DataFrame:
    return newsletter.leaving_soon_pick(
        Models(Source(spark, source_dir)).mart_film_lifecycle_current)


def underrated_pick(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, gap = _marts(spark, source_dir)
    return newsletter.underrated_pick(gap)


def overrated_pick(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, gap = _marts(spark, source_dir)
    return newsletter.overrated_pick(gap)


def runners_up(spark: SparkSession, source_dir: str, genre: str | None = None) -> DataFrame:
    _, current, gap = _marts(spark, source_dir)
    return newsletter.runners_up(newsletter.candidates(current, gap), genre)


def subscriber_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    src, current, gap = _marts(spark, source_dir)
    return newsletter.subscriber_digests(src("newsletter_subscribers"), current, gap)


def digest_fields(spark: SparkSession, source_dir: str,
                  day: dt.date | str | None = None) -> DataFrame:
    src, current, gap = _marts(spark, source_dir)
    details = newsletter.digest_details(src("newsletter_subscribers"), current, gap)
    return newsletter.digest_fields(details, day or dt.date.today())


def newsletter_reason_line(spark: SparkSession, source_dir: str) -> DataFrame:
    src, current, gap = _marts(spark, source_dir)
    return newsletter.newsletter_reason_line(
        newsletter.digest_details(src("newsletter_subscribers"), current, gap))


def weekly_newsletter(spark: SparkSession, source_dir: str,
                      day: dt.date | str | None = None) -> DataFrame:
    """Digests of the whole list with their mail-merge fields, one row per subscriber."""
    src, current, gap = _marts(spark, source_dir)
    details = newsletter.digest_details(src("newsletter_subscribers"), current, gap)
    return newsletter.weekly_rows(details, day or dt.date.today())


def apply_subscriptions(spark: SparkSession, source_dir: str,
                        target_dir: str | None = None) -> DataFrame:
    """Outcomes of all requests; the next subscriber table is written as a new snapshot."""
    src = Source(spark, source_dir)
    subs, reqs = src("newsletter_subscribers"), src("subscription_requests")
    table = target_dir or new_run_folder(spark, "newsletter_subscribers")
    storage.write_version(subscriptions.subscriber_state(subs, reqs), table)
    return subscriptions.apply_subscriptions(subs, reqs)


def subscriber_state(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Source(spark, source_dir)
    return subscriptions.subscriber_state(src("newsletter_subscribers"),
                                          src("subscription_requests"))
