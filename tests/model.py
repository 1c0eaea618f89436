"""Plain-Python models of the jobs, for checking small inputs exactly."""

from __future__ import annotations

import collections
import math
import re

_WS = re.compile(r"\s+")


def tokens(line: str) -> list[str]:
    return _WS.split(line)


def links_of(lines) -> list[tuple[str, str]]:
    out = []
    for line in lines:
        t = tokens(line)
        if len(t) < 3:
            raise ValueError(line)
        out.append((t[0], t[2]))
    return out


def ranks_after(links, rounds: int) -> dict[str, float]:
    """The recurrence, straight from its definition."""
    edges = set(links)
    neighbours = collections.defaultdict(list)
    for s, d in edges:
        neighbours[s].append(d)
    ranks = {s: 1.0 for s in neighbours}
    for _ in range(rounds):
        received = collections.defaultdict(float)
        for u, r in ranks.items():
            for v in neighbours.get(u, ()):
                received[v] += r / len(neighbours[u])
        ranks = {v: x * 0.85 + 0.15 for v, x in received.items()}
    return ranks


def close(a: dict, b: dict, rel: float = 1e-9) -> bool:
    return a.keys() == b.keys() and all(math.isclose(a[k], b[k], rel_tol=rel, abs_tol=1e-12) for k in a)


def as_dict(df) -> dict:
    return {r[0]: r[1] for r in df.collect()}
