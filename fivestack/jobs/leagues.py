"""Compute tournament standings from the raw archive."""

from pyspark.sql import SparkSession

from fivestack.jobs.result import JobResult, finish_job
from fivestack.operators import leagues, parsing
from fivestack.sources import files
from fivestack.sources.archive import scan_match_lines
from fivestack.sources.scratch import materialized
from fivestack.sources.tables import write_table


def league_standings(spark: SparkSession, archive: str, output: str) -> JobResult:
    """Write the standings of named teams in each tournament league."""
    files.require_absent(spark, output)
    lines_df = parsing.parse_lines(scan_match_lines(spark, archive), parsing.SEQUENCED)
    with materialized(lines_df, "parsed-lines") as parsed_df:
        malformed_count = parsed_df.filter(
            ~parsing.is_accepted(parsing.SEQUENCED)
        ).count()
        valid_df = parsing.select_accepted_matches(parsed_df, parsing.SEQUENCED)
        standings_df = write_table(leagues.standings(valid_df), output)
    return finish_job(
        "league_standings", standings_df, {"malformed_match_lines": malformed_count}
    )
