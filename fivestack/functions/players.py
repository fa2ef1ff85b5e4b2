"""Column expressions for decoding player fields and lobby types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fivestack.functions.arrays import count_before_null
from fivestack.schema import (
    ABANDONED_STATUS,
    ANONYMOUS_ACCOUNT,
    COOP_LOBBY,
    DIRE_BIT,
    PUBLIC_LOBBY,
    TOURNAMENT_LOBBY,
)


def is_against_humans(lobby_type: Column) -> Column:
    """Return whether the lobby counts towards win rates: any type except co-op against bots."""
    return lobby_type != COOP_LOBBY


def is_competitive(lobby_type: Column) -> Column:
    """Return whether the lobby counts towards team statistics: public or tournament."""
    return lobby_type.isin(PUBLIC_LOBBY, TOURNAMENT_LOBBY)


def lobby_name(lobby_type: Column) -> Column:
    """Map a lobby type to ``public``, ``tournament``, ``coop`` or ``other``."""
    return (
        F.when(lobby_type == PUBLIC_LOBBY, "public")
        .when(lobby_type == TOURNAMENT_LOBBY, "tournament")
        .when(lobby_type == COOP_LOBBY, "coop")
        .otherwise("other")
    )


def is_radiant(player_slot: Column) -> Column:
    """Return whether a slot, regular or not, is on the radiant side; null for a null slot."""
    return player_slot.bitwiseAND(DIRE_BIT) == 0


def side_name(player_slot: Column) -> Column:
    """Map a slot to ``radiant`` or ``dire``; null for a null slot."""
    return F.when(is_radiant(player_slot), "radiant").when(
        player_slot.isNotNull(), "dire"
    )


def has_won(player_slot: Column, radiant_win: Column) -> Column:
    """Return whether the slot's side won; null if the slot or the outcome is null."""
    return is_radiant(player_slot) == radiant_win


def has_abandoned(leaver_status: Column) -> Column:
    """Return whether the player abandoned the match; never null."""
    return leaver_status.eqNullSafe(ABANDONED_STATUS)


def is_identified(account_id: Column) -> Column:
    """Return whether the player is neither a bot nor anonymous; never null."""
    return account_id.isNotNull() & (account_id != ANONYMOUS_ACCOUNT)


def count_players_before_first_bot(account_ids: Column) -> Column:
    """Count the players listed before the first bot (a null account id)."""
    return count_before_null(account_ids)


def counted_accounts(account_ids: Column) -> Column:
    """Return the accounts included in player counts: non-anonymous and listed before any bot."""
    ids_before_bot = F.slice(
        account_ids, 1, count_players_before_first_bot(account_ids)
    )
    return F.array_remove(ids_before_bot, ANONYMOUS_ACCOUNT)


def player_fields(*names: str) -> Column:
    """Project the ``players`` array to the given fields to enable nested schema pruning.

    A null element becomes a struct whose fields are all null.
    """
    return F.arrays_zip(*[F.col(f"players.{name}").alias(name) for name in names])
