"""Plain-SQL statements of what the jobs compute, for checking them.

Each job module defines constants named ``<JOB>_SQL`` built from these
templates.  They run on any engine with DuckDB's dialect over views named
after the tables (``defects``, ``projects``, ``calendar_days``,
``project_status_log``, ``defect_feed``) and state the result the
corresponding Spark job must return, including the three-stage lattice
search of the fit, its bounds and its tie rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from defectscope.operators.fit import DEFAULT_BOUNDS, FitBounds

CLOSED_SQL = "p.status IN ('Completado', 'Terminado')"
RELAXED_SQL = "lower(rtrim(p.status)) IN ('completado', 'terminado')"


def _cols(keys: Sequence[str], prefix: str = "") -> str:
    return "".join(f"{prefix}{k}, " for k in keys)


def _match(keys: Sequence[str], a: str, b: str) -> str:
    return "".join(f" AND {a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in keys)


def _group(keys: Sequence[str]) -> str:
    return f" GROUP BY {', '.join(keys)}" if keys else ""


def _window(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)}" if keys else ""


def events_cte(closed: str = CLOSED_SQL, project_filter: str | None = None, projects: str = "projects") -> str:
    """``ev``: the closed-project extract at defect grain with project attributes."""
    where = project_filter if project_filter is not None else closed
    return f"""ev AS (
  SELECT p.project_key, p.project_name, p.business_unit, p.methodology, c.day_date AS defect_date
  FROM defects d
  JOIN {projects} p ON d.project_key = p.project_key
  JOIN calendar_days c ON d.date_key = c.date_key
  WHERE {where}
)"""


def series_ctes(keys: Sequence[str] = (), name: str = "project_name", source: str = "ev") -> str:
    """``st``, ``rel``, ``hist``, ``mx`` and the dense ``series(*keys, rel_month, observed)``."""
    start_keys = [k for k in keys if k != name]
    k = _cols(keys)
    sk = _cols(start_keys)
    return f"""named AS (SELECT * FROM {source} WHERE {name} IS NOT NULL),
st AS (SELECT {sk}{name}, min(defect_date) AS start_date FROM named GROUP BY {sk}{name}),
rel AS (
  SELECT {_cols(keys, 'e.')}(year(e.defect_date) - year(s.start_date)) * 12
         + month(e.defect_date) - month(s.start_date) + 1 AS rel_month
  FROM named e JOIN st s ON e.{name} = s.{name}{_match(start_keys, 'e', 's')}
),
hist AS (SELECT {k}rel_month, count(*) AS observed FROM rel GROUP BY {k}rel_month),
mx AS (SELECT {k}max(rel_month) AS max_month FROM hist{_group(keys)}),
spine AS (SELECT {k}unnest(generate_series(1, max_month)) AS rel_month FROM mx),
series AS (
  SELECT {_cols(keys, 'g.')}CAST(g.rel_month AS INTEGER) AS rel_month, CAST(coalesce(h.observed, 0) AS BIGINT) AS observed
  FROM spine g LEFT JOIN hist h ON h.rel_month = g.rel_month{_match(keys, 'h', 'g')}
)"""


def _g(t: str, i: str, b: FitBounds) -> str:
    s = f"(CAST({i} AS DOUBLE) / {float(b.lattice)!r})"
    return f"(({t} / ({s} * {s})) * exp(-({t} * {t}) / (({s} * {s}) * 2.0)))"


def _k(yg: str, gg: str, b: FitBounds) -> str:
    return f"least(greatest({yg} / {gg}, {float(b.k_min)!r}), {float(b.k_max)!r})"


def _stage(n: int, keys: Sequence[str], cand: str, b: FitBounds) -> str:
    k = _cols(keys)
    g = _g("p.t", "c.i", b)
    kk = _k("yg", "gg", b)
    return f"""sums{n} AS (
  SELECT {_cols(keys, 'c.')}c.i, sum(p.y * {g}) AS yg, sum({g} * {g}) AS gg
  FROM {cand} c JOIN pts p ON TRUE{_match(keys, 'p', 'c')}
  GROUP BY {_cols(keys, 'c.')}c.i
),
scored{n} AS (
  SELECT {k}i, {kk} * {kk} * gg - {kk} * yg * 2.0 AS score FROM sums{n}
),
ranked{n} AS (SELECT *, min(score) OVER ({_window(keys)}) AS best_score FROM scored{n}),
best{n} AS (
  SELECT {k}max(i) AS best FROM ranked{n}
  WHERE score <= best_score + abs(best_score) * {b.tie_tolerance!r}{_group(keys)}
)"""


def fit_ctes(keys: Sequence[str] = (), bounds: FitBounds = DEFAULT_BOUNDS, source: str = "series") -> str:
    """``info`` and ``fit(*keys, sigma, k, sse, max_month, observed_total, sigma_at_bound, k_at_bound, fit_status)``."""
    b = bounds
    k = _cols(keys)
    coarse = f"list_distinct(list_concat(generate_series({b.i_min}, {b.i_max}, {b.coarse_step}), [{b.i_max}]))"
    g = _g("p.t", "b.best", b)
    return f"""pts AS (SELECT {k}CAST(rel_month AS DOUBLE) AS t, CAST(observed AS DOUBLE) AS y FROM {source}),
info AS (
  SELECT {k}CAST(max(t) AS INTEGER) AS max_month, CAST(sum(y) AS BIGINT) AS observed_total,
         CASE WHEN max(t) IS NULL THEN 'no_data' WHEN max(t) <= 1 THEN 'underdetermined' ELSE 'ok' END AS fit_status
  FROM pts{_group(keys)}
),
okinfo AS (SELECT {k}max_month FROM info WHERE fit_status = 'ok'),
cand1 AS (SELECT {k}unnest({coarse}) AS i FROM okinfo),
{_stage(1, keys, 'cand1', b)},
cand2 AS (
  SELECT {k}best + o AS i FROM best1, (SELECT unnest(generate_series({-b.mid_span}, {b.mid_span}, {b.mid_step})) AS o) offs
  WHERE best + o BETWEEN {b.i_min} AND {b.i_max}
),
{_stage(2, keys, 'cand2', b)},
cand3 AS (
  SELECT {k}best + o AS i FROM best2, (SELECT unnest(generate_series({-b.fine_span}, {b.fine_span}, 1)) AS o) offs
  WHERE best + o BETWEEN {b.i_min} AND {b.i_max}
),
{_stage(3, keys, 'cand3', b)},
ksum AS (
  SELECT {_cols(keys, 'b.')}b.best, sum(p.y * {g}) AS yg, sum({g} * {g}) AS gg
  FROM best3 b JOIN pts p ON TRUE{_match(keys, 'p', 'b')}
  GROUP BY {_cols(keys, 'b.')}b.best
),
kfit AS (SELECT {k}best, CAST(best AS DOUBLE) / {float(b.lattice)!r} AS sigma, {_k('yg', 'gg', b)} AS k FROM ksum),
sfit AS (
  SELECT {_cols(keys, 'f.')}f.best, f.sigma, f.k,
         sum((p.y - f.k * {_g('p.t', 'f.best', b)}) * (p.y - f.k * {_g('p.t', 'f.best', b)})) AS sse
  FROM kfit f JOIN pts p ON TRUE{_match(keys, 'p', 'f')}
  GROUP BY {_cols(keys, 'f.')}f.best, f.sigma, f.k
),
fit AS (
  SELECT {_cols(keys, 'i.')}f.sigma, f.k, f.sse, i.max_month, i.observed_total,
         CASE WHEN f.best IS NULL THEN NULL ELSE f.best IN ({b.i_min}, {b.i_max}) END AS sigma_at_bound,
         CASE WHEN f.best IS NULL THEN NULL ELSE f.k IN ({float(b.k_min)!r}, {float(b.k_max)!r}) END AS k_at_bound,
         i.fit_status
  FROM info i LEFT JOIN sfit f ON TRUE{_match(keys, 'f', 'i')}
)"""


def rate(t: str, sigma: str, k: str) -> str:
    """The Rayleigh curve in SQL, with the same operation order as the jobs."""
    s2 = f"({sigma} * {sigma})"
    return f"({k} * (({t} / {s2}) * exp(-({t} * {t}) / ({s2} * 2.0))))"


def with_ctes(*ctes: str, select: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + select


def latest_change_cte(as_of: str | None = None) -> str:
    """``last``: each project's latest logged change (greatest changed_at, then change_id)."""
    cond = f" AND changed_at <= {as_of}" if as_of else ""
    return f"""ranked_log AS (
  SELECT *, row_number() OVER (PARTITION BY project_key ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM project_status_log WHERE project_key IS NOT NULL{cond}
),
last AS (SELECT project_key, to_status, changed_at FROM ranked_log WHERE rn = 1)"""


CURRENT_PROJECTS_CTE = """current_projects AS (
  SELECT p.project_key, p.project_name,
         CASE WHEN last.project_key IS NOT NULL THEN last.to_status ELSE p.status END AS status,
         p.business_unit, p.client_name, p.methodology, p.planned_start, p.closed_on, p.team_size,
         last.changed_at AS status_changed_at
  FROM projects p LEFT JOIN last ON p.project_key = last.project_key
)"""

ISO_DATE_SQL = (
    "CASE WHEN regexp_full_match(reported_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') "
    "AND strftime(try_strptime(substr(reported_on, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(reported_on, 1, 10) "
    "THEN CAST(try_strptime(substr(reported_on, 1, 10), '%Y-%m-%d') AS DATE) END"
)

PARSED_FEED_CTE = f"""parsed AS (
  SELECT *, {ISO_DATE_SQL} AS defect_date FROM defect_feed
)"""
