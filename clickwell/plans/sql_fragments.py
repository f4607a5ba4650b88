"""Shared pieces of the DuckDB statements that state what the jobs return.

These statements are used by the test suite as independent oracles over the
same Parquet tables, registered as views under their table names.
"""


def duck_u(purpose: str, key: str = "imp_id", seed: int = 42) -> str:
    """DuckDB form of the hashed uniform draw."""
    return (f"(CAST('0x' || substr(md5('{purpose}:{seed}:' || CAST({key} AS VARCHAR)), 1, 13) AS BIGINT)"
            f" / 4503599627370496.0)")


def duck_split(purpose: str = "split", key: str = "imp_id") -> str:
    u = duck_u(purpose, key)
    return f"CASE WHEN {u} < 0.2 THEN 'test' WHEN {u} < 0.28 THEN 'val' ELSE 'train' END"


NUMERIC_COLS = [f"I{i}" for i in range(1, 14)]
CATEGORICAL_COLS = [f"C{i}" for i in range(1, 27)]
TARGET_COLS = [f"C{i}" for i in range(1, 6)]
