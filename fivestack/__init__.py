"""Archive, audit and analyse the match history of a five-versus-five game on Spark."""

__version__ = "0.1.0"
