"""PySpark pipelines that turn daily product feeds into validated tables with full change history."""
