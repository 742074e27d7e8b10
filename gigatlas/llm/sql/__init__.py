"""Reference implementations of the corpus jobs in plain DuckDB SQL, used to verify test results."""

from pathlib import Path


def statement(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
