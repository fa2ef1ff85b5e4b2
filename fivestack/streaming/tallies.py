"""Streaming aggregations by hero, team and account. Late and duplicate rows are counted too."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fivestack.operators import fifth_pick, parsing, reports
from fivestack.operators.matches import identified_appearances
from fivestack.streaming.job import StreamJob


class HeroWinRates(StreamJob):
    """Update hero win rates as archive lines arrive."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counters_ddl = ", ".join(
            f"{name} BIGINT" for name in reports.WIN_RATE.counter_names()
        )
        schema_ddl = (
            f"hero_id INT, games BIGINT, wins BIGINT, win_rate DOUBLE, {counters_ddl}"
        )
        self.rates = self._table("rates", schema_ddl, ["hero_id"])

    def transform(self, source: DataFrame) -> DataFrame:
        return reports.WIN_RATE.tally(
            parsing.parse_and_flag_lines(source, parsing.WIN_RATE)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.rates.replace(batch.withColumn("win_rate", F.try_divide("wins", "games")))

    def read(self) -> DataFrame:
        return reports.WIN_RATE.rows(self.rates.read())

    def counters(self) -> DataFrame:
        """Return one row with cumulative counts of rejected, dropped and flagged lines."""
        return reports.WIN_RATE.counters(self.rates.read())


class UsualFifthPicks(StreamJob):
    """Maintain a lookup of the most common fifth hero for each four-hero combination.

    Counts only increase, so a combination's top pick is the best one reported by any batch.
    Each batch therefore writes its own top picks without reading the lookup or unchanged counts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema_ddl = "team_key STRING, key_games BIGINT, fifth_hero_id INT, games BIGINT, wins BIGINT"
        self.lookup = self._table(
            "lookup", schema_ddl, ["team_key"], merge=fifth_pick.usual_fifth_pick
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return fifth_pick.count_picks_and_team_keys(source)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.lookup.upsert(fifth_pick.usual_fifth_pick(batch))

    def read(self) -> DataFrame:
        return self.lookup.read()


class PlayerCounts(StreamJob):
    """Update each identified account's match count as matches arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema_ddl = (
            "account_id BIGINT, matches BIGINT, first_seq BIGINT, last_seq BIGINT"
        )
        self.accounts = self._table("accounts", schema_ddl, ["account_id"])

    def transform(self, source: DataFrame) -> DataFrame:
        return (
            identified_appearances(source)
            .groupBy("account_id")
            .agg(
                F.count("*").alias("matches"),
                F.min("match_seq_num").alias("first_seq"),
                F.max("match_seq_num").alias("last_seq"),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.accounts.upsert(batch)

    def read(self) -> DataFrame:
        return self.accounts.read()
