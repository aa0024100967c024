"""Reference SQL (DuckDB dialect) stating what some queries return, over tables named as the inputs."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of query ``name``; ``{{other}}`` inlines the SQL of query ``other``."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        text = text[:start] + load(text[start + 2 : end].strip()) + text[end + 2 :]
    return text


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
