"""Jobs that generate text reports from the raw archive.

Each job reads the archive once, skips and counts invalid lines, and fails if the output directory
already exists.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fivestack.functions.numbers import sums
from fivestack.jobs.result import JobResult, finish_job
from fivestack.operators import fifth_pick, parsing, reports
from fivestack.sources import files
from fivestack.sources.archive import scan_match_lines
from fivestack.sources.key_value import read_key_value_text, write_key_value_text
from fivestack.sources.scratch import materialize, materialized


def write_report(
    report: reports.Report, flagged_df: DataFrame, output: str
) -> JobResult:
    """Write a report from parsed, flagged lines and return its aggregates and counters."""
    aggregated_df = materialize(
        report.tally(flagged_df), f"{report.profile.name}-tally"
    )
    write_key_value_text(
        report.rows(aggregated_df), report.key, F.expr(report.value), output
    )
    return JobResult(aggregated_df, report.counters(aggregated_df).first().asDict())


def _report_on_archive(
    spark: SparkSession, report: reports.Report, archive: str, output: str
) -> JobResult:
    files.require_absent(spark, output)
    flagged_df = parsing.parse_and_flag_lines(
        scan_match_lines(spark, archive), report.profile
    )
    return write_report(report, flagged_df, output)


def win_rate(spark: SparkSession, archive: str, output: str) -> JobResult:
    """Write each hero's win rate, excluding co-op games."""
    result = _report_on_archive(spark, reports.WIN_RATE, archive, output)
    return finish_job("win_rate", reports.WIN_RATE.rows(result.rows), result.counters)


def fifth_picks(spark: SparkSession, archive: str, output: str) -> JobResult:
    """Write game and win counts per fifth pick for every four-hero combination."""
    result = _report_on_archive(spark, reports.FIFTH_PICK, archive, output)
    report_df = read_key_value_text(spark, output, "team_key STRING, report STRING")
    return finish_job("fifth_picks", report_df, result.counters)


def player_counts(spark: SparkSession, archive: str, output: str) -> JobResult:
    """Write the match count for each identified account."""
    result = _report_on_archive(spark, reports.PLAYERS, archive, output)
    return finish_job(
        "player_counts", reports.PLAYERS.rows(result.rows), result.counters
    )


def sanity_check(spark: SparkSession, archive: str) -> JobResult:
    """Check that the archive contains no duplicate match ids."""
    validation_df = materialize(
        reports.sanity_check(scan_match_lines(spark, archive)), "verdict"
    )
    counters = validation_df.first().asDict()
    passed = counters.pop("passed")
    return finish_job("sanity_check", validation_df, counters, passed)


def _build_overview(
    win_rates_df: DataFrame, fifth_picks_df: DataFrame, players_df: DataFrame
) -> DataFrame:
    """Union the three reports' aggregates into one ``(job, report_key, games, wins)`` table."""

    def build_section(
        report: reports.Report, df: DataFrame, games_col: str, wins: Column
    ) -> DataFrame:
        return df.select(
            F.lit(report.profile.name).alias("job"),
            F.col(report.key).cast("string").alias("report_key"),
            F.col(games_col).alias("games"),
            wins.cast("long").alias("wins"),
        )

    team_totals_df = (
        fifth_pick.count_picks_from_rosters(fifth_picks_df)
        .groupBy("team_key")
        .agg(*sums("games", "wins"))
    )
    return (
        build_section(
            reports.WIN_RATE,
            reports.WIN_RATE.rows(win_rates_df),
            "games",
            F.col("wins"),
        )
        .union(
            build_section(reports.FIFTH_PICK, team_totals_df, "games", F.col("wins"))
        )
        .union(
            build_section(
                reports.PLAYERS,
                reports.PLAYERS.rows(players_df),
                "matches",
                F.lit(None),
            )
        )
    )


def all_reports(spark: SparkSession, archive: str, output: str) -> JobResult:
    """Write all three reports, their counters and the uniqueness check result from a single parse.

    Each report is written to a subdirectory of ``output``. ``summary`` holds the counters and the
    check result as one line of JSON. Duplicate ids are reported but do not fail the run.
    """
    files.require_absent(spark, output)
    lines_df = parsing.parse_lines(
        scan_match_lines(spark, archive), *parsing.REPORT_PROFILES
    )
    aggregated_dfs, summary = [], {}
    with materialized(
        lines_df.drop("block_name", "line_text"), "parsed-lines"
    ) as parsed_df:
        for report in (reports.WIN_RATE, reports.FIFTH_PICK, reports.PLAYERS):
            name, flagged_df = report.profile.name, parsing.project_to_profile(
                parsed_df, report.profile
            )
            result = write_report(report, flagged_df, f"{output}/{name}")
            aggregated_dfs.append(result.rows)
            summary |= {
                f"{name}.{counter}": value for counter, value in result.counters.items()
            }
        validation = reports.check_match_id_uniqueness(
            parsing.project_to_profile(parsed_df, parsing.SANITY)
        ).first()
    summary |= {
        f"sanity.{counter}": value for counter, value in validation.asDict().items()
    }

    single_row_df = spark.range(1, numPartitions=1)
    columns = [F.lit(value).alias(name) for name, value in summary.items()]
    single_row_df.select(*columns).write.json(f"{output}/summary")
    return finish_job("all_reports", _build_overview(*aggregated_dfs), summary)
