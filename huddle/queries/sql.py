"""DuckDB SQL fragments for building the reference queries, written to be easy to verify."""

from __future__ import annotations

INITIAL_CENTROIDS = "SELECT k AS model, cluster_id, centroid FROM start_centroids"
INITIAL_CENTROIDS_K10 = f"{INITIAL_CENTROIDS} WHERE k = 10"
MODELS = "SELECT model_name AS model, cluster_id, centroid FROM model_centroids"
LIVE_MODEL = f"{MODELS} WHERE model_name = 'live'"
NEXT_MODEL = f"{MODELS} WHERE model_name = 'next'"

K_LIST = r"""
SELECT trim(line)::INT AS k, count(*) AS times_listed
FROM k_lines WHERE regexp_full_match(trim(line), '\+?0*[1-9][0-9]{0,8}') GROUP BY k
"""

# JVM double syntax.
_SPACE = r"[\x00-\x20]*"
_DECIMAL = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_HEXADECIMAL = r"0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
_NUMBER = f"{_SPACE}[+-]?(?:NaN|Infinity|(?:{_DECIMAL}|{_HEXADECIMAL})[fFdD]?){_SPACE}"


def number(token: str) -> str:
    """Build an expression that parses a token as a JVM double, yielding NULL if it is invalid."""
    digits = f"replace(regexp_extract({token}, '[xX](.*)[pP]', 1), '.', '')"
    mantissa = f"""list_reduce(
        list_transform(string_split({digits}, ''), lambda digit: ('0x' || digit)::INT::DOUBLE),
        lambda high, low: high * 16 + low)"""
    exponent = rf"""regexp_extract({token}, '[pP]([+-]?[0-9]+)', 1)::DOUBLE
        - 4 * length(regexp_extract({token}, '\.(.*)[pP]', 1))"""
    return f"""CASE WHEN regexp_full_match({token}, '{_NUMBER}') THEN
        CASE WHEN regexp_matches({token}, '^{_SPACE}-') THEN -1 ELSE 1 END
        * CASE WHEN regexp_matches({token}, '[xX]') THEN {mantissa} * pow(2, {exponent})
               ELSE coalesce(TRY_CAST(regexp_extract({token}, 'NaN|Infinity|{_DECIMAL}') AS DOUBLE), 'inf') END
    END"""


def fields(line: str) -> str:
    """Build an expression that splits a line on commas and drops trailing empty fields."""
    return f"CASE WHEN rtrim({line}, ',') = '' THEN [] ELSE string_split(rtrim({line}, ','), ',') END"


def is_valid_point(vector: str, width: int | str = 3) -> str:
    """Build a predicate that checks whether a vector consists of exactly ``width`` finite numbers."""
    return f"(len({vector}) = {width} AND len(list_filter({vector}, lambda v: isfinite(v))) = {width})"


def usable(table: str = "points", id_col: str = "point_id", width: int = 3) -> str:
    """Build a query for the rows with valid feature vectors, also exposing ``id_col`` as ``id``."""
    return f"SELECT {id_col} AS id, * FROM {table} WHERE {is_valid_point('features', width)}"


def xyz(vector: str, prefix: str = "") -> str:
    """Build a select list that expands a 3D vector into x, y and z columns."""
    return ", ".join(
        f"{vector}[{index}] AS {prefix}{axis}" for index, axis in enumerate("xyz", 1)
    )


def distance(left: str, right: str, width: int = 3) -> str:
    """Build an expression for the squared Euclidean distance between two vectors."""
    diffs = [f"({left}[{index}] - {right}[{index}])" for index in range(1, width + 1)]
    return f"({' + '.join(f'{diff} * {diff}' for diff in diffs)})"


def per_axis(template: str, width: int = 3) -> str:
    """Build a SQL list with one expression per coordinate, replacing ``#`` in ``template`` with the 1-based index."""
    return f"[{', '.join(template.replace('#', str(index)) for index in range(1, width + 1))}]"


def draw(id_col: str = "id") -> str:
    """Build a deterministic pseudorandom sort key by hashing the row id with seed 42."""
    return f"md5('42:' || {id_col})"


def sample_initial_centroids(rows: str, k: int) -> str:
    """Build a query that takes the first k rows in seeded hash order as initial centroids."""
    return f"""SELECT {k} AS model, row_number() OVER (ORDER BY {draw()}) - 1 AS cluster_id, features AS centroid
        FROM ({rows}) QUALIFY cluster_id < {k}"""


def nearest(rows: str, centroids: str, width: int = 3, tie: float = 0) -> str:
    """Build a query that adds the nearest ``cluster_id``, ``centroid`` and ``sq_dist`` to each row, per ``model``.

    Each input row must have a unique ``id``.
    """
    return f"""SELECT p.*, w.model, w.cluster_id, w.centroid, w.sq_dist FROM ({rows}) p JOIN (
        SELECT id, model, min(cluster_id) AS cluster_id, arg_min(centroid, cluster_id) AS centroid,
               arg_min(d, cluster_id) AS sq_dist
        FROM (SELECT p.id, c.model, c.cluster_id, c.centroid, {distance("p.features", "c.centroid", width)} AS d
              FROM ({rows}) p, ({centroids}) c
              QUALIFY d <= min(d) OVER (PARTITION BY p.id, c.model) * (1 + {tie}))
        GROUP BY id, model) w USING (id)"""


def lloyd(
    rows: str,
    initial_centroids: str,
    tolerance: float,
    limit: int = 300,
    width: int = 3,
    weight: str = "1",
    tie: float = 0,
) -> str:
    """Build a WITH clause that runs Lloyd's algorithm for every ``model`` in ``initial_centroids``.

    Defines the CTEs ``pts`` (input rows), ``history`` (centroids after each iteration), ``fitted`` (final centroids),
    ``labelled`` (final cluster assignments) and ``clusters`` (``fitted`` with ``n``, ``weight`` and ``sse``).
    """
    return f"""WITH RECURSIVE
    pts AS MATERIALIZED ({rows}),
    history AS (
        SELECT model, 0 AS rounds, cluster_id, centroid, centroid AS previous, 0::BIGINT AS n_last_round,
               'inf'::DOUBLE AS delta
        FROM ({initial_centroids})
        UNION ALL (
            WITH running AS (SELECT * FROM history WHERE delta > {tolerance} AND rounds < {limit}),
            means AS (
                SELECT model, cluster_id, count(*) AS n,
                       {per_axis(f"sum({weight} * features[#]) / sum({weight})", width)} AS mean
                FROM ({nearest("FROM pts", "FROM running", width, tie)}) GROUP BY model, cluster_id),
            moved AS (
                SELECT *, coalesce(mean, centroid) AS target FROM running LEFT JOIN means USING (model, cluster_id))
            SELECT model, rounds + 1, cluster_id, target, centroid, coalesce(n, 0),
                   sum({distance("target", "centroid", width)}) OVER (PARTITION BY model)
            FROM moved)),
    fitted AS MATERIALIZED (
        SELECT *, delta <= {tolerance} AS converged
        FROM history QUALIFY rounds = max(rounds) OVER (PARTITION BY model)),
    labelled AS MATERIALIZED ({nearest("FROM pts", "FROM fitted", width, tie)}),
    clusters AS (
        SELECT fitted.*, coalesce(n, 0) AS n, coalesce(mass, 0) AS weight, coalesce(sse, 0) AS sse
        FROM fitted LEFT JOIN (
            SELECT model, cluster_id, count(*) AS n, sum({weight}) AS mass, sum({weight} * sq_dist) AS sse
            FROM labelled GROUP BY model, cluster_id) USING (model, cluster_id))
    """


POINTS = usable()
SPECTRA = usable("spectra", "spectrum_id", 32)
LIVE_ASSIGNMENTS = nearest(POINTS, LIVE_MODEL)

CLASSIFIED_LINES = rf"""
SELECT *, array_to_string(parts[2:4], ',') AS cleaned,
       CASE WHEN NOT regexp_matches(line, '[^\x00-\x20]') THEN 'blank'
            WHEN len(parts) < 4 THEN 'short'
            WHEN list_count(features) < 3 THEN 'not_numeric'
            WHEN {is_valid_point("features")} THEN 'kept'
            ELSE 'kept_not_finite' END AS outcome
FROM (SELECT *, list_transform(parts[2:4], lambda token: {number("token")}) AS features
      FROM (SELECT *, {fields("line")} AS parts FROM raw_lines))
"""
NUMERIC_LINES = f"SELECT * FROM ({CLASSIFIED_LINES}) WHERE outcome LIKE 'kept%'"

LINE_VECTORS = f"""
SELECT line_id, list_transform({fields("line")}, lambda token: {number("token")}) AS features FROM point_lines
"""
