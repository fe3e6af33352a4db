"""SQL text for Borůvka rounds, unrolled, as an independent statement of a forest.

Used to build reference SQL (DuckDB dialect) for the forest and component
jobs: each round picks every label's lightest edge with ``QUALIFY
row_number()``, finds the labels of the new trees with a recursive CTE
walking chosen edges from each tree's mutual pair, and relabels the edges.
Labels of vertices are composed round by round.

``edges`` must define ``e(<key,> lo, hi, weight)`` with ``lo < hi`` and
``v(<key,> id)``; ``key`` optionally names a graph key column.
"""

from __future__ import annotations


def boruvka_ctes(rounds: int, key: str | None = None, prefix: str = "", edges: str = "e", vertices: str = "v") -> str:
    """CTEs ``a0..aR``, ``m1..mR`` (choices), ``l1..lR`` (labels), ``c0..cR``.

    ``prefix`` is put before every CTE name (including ``forest`` and
    ``labels``) so that two instances can share one statement.
    """
    k = f"{key}, " if key else ""
    on = (lambda x, y: f" AND {x}.{key} = {y}.{key}") if key else (lambda x, y: "")
    sel = (lambda x: f"{x}.{key}, ") if key else (lambda x: "")
    parts = [
        f"""{prefix}a0 AS MATERIALIZED (
  SELECT {k}lo AS a, hi AS b, weight, lo AS src, hi AS dst FROM {edges}
  UNION ALL SELECT {k}hi, lo, weight, lo, hi FROM {edges})""",
        f"{prefix}c0 AS (SELECT {k}id, id AS lab FROM {vertices})",
    ]
    for i in range(1, rounds + 1):
        p = i - 1
        parts.append(
            f"""{prefix}m{i} AS MATERIALIZED (
  SELECT * FROM {prefix}a{p}
  QUALIFY row_number() OVER (PARTITION BY {k}a ORDER BY weight, src, dst) = 1)"""
        )
        parts.append(
            f"""{prefix}l{i}({k}id, root) AS (
  SELECT {sel('x')}x.a, x.a FROM {prefix}m{i} x JOIN {prefix}m{i} y ON x.b = y.a AND y.b = x.a{on('x', 'y')} WHERE x.a < x.b
  UNION SELECT {sel('m')}m.a, l.root FROM {prefix}m{i} m JOIN {prefix}l{i} l ON m.b = l.id{on('m', 'l')})"""
        )
        parts.append(
            f"""{prefix}a{i} AS MATERIALIZED (
  SELECT {sel('t')}x.root AS a, y.root AS b, t.weight, t.src, t.dst
  FROM {prefix}a{p} t JOIN {prefix}l{i} x ON t.a = x.id{on('t', 'x')} JOIN {prefix}l{i} y ON t.b = y.id{on('t', 'y')}
  WHERE x.root <> y.root)"""
        )
        parts.append(
            f"""{prefix}c{i} AS MATERIALIZED (
  SELECT {sel('c')}c.id, coalesce(l.root, c.lab) AS lab FROM {prefix}c{p} c LEFT JOIN {prefix}l{i} l ON l.id = c.lab{on('c', 'l')})"""
        )
    forest = " UNION ".join(
        f"SELECT {k}src, dst, weight, {i} AS round FROM {prefix}m{i}" for i in range(1, rounds + 1)
    )
    parts.append(
        f"""{prefix}forest AS MATERIALIZED (
  SELECT {k}src, dst, min(weight) AS weight, min(round) AS round FROM ({forest}) f GROUP BY {k}src, dst)"""
    )
    parts.append(
        f"""{prefix}labels AS MATERIALIZED (
  SELECT {k}id, min(id) OVER (PARTITION BY {k}lab) AS component FROM {prefix}c{rounds})"""
    )
    return ",\n".join(parts)
