"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each `<job>.sql` file reads the landed tables as views of the same names. Files that
start with `-- uses: <name>` are prefixed with the common table expressions of
`<name>.cte.sql`.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def reference_sql(job: str) -> str:
    text = _read(f"{job}.sql")
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        parts = [p.strip() for p in first[len("-- uses:"):].split(",") if p.strip()]
        ctes = ",\n".join(_read(f"{p}.cte.sql").strip().rstrip(",") for p in parts)
        body = "\n".join(text.splitlines()[1:]).strip()
        if body.upper().startswith("WITH "):
            body = body[5:]
            return f"WITH {ctes},\n{body}"
        return f"WITH {ctes}\n{body}"
    return text


def available_jobs() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.endswith(".cte.sql"))
