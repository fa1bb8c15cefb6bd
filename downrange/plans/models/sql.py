"""The model jobs' results stated in DuckDB SQL over the input tables, for tests to compare with.

Neighbours are found among all pairs here, which is what the jobs themselves avoid.
"""

from downrange.plans.launches.sql import LAUNCH_TABLE
from downrange.plans.models.preparation import FEATURES

_EXAMPLES = f"""
    SELECT row_id, block, [{", ".join(f"{name}::DOUBLE" for name in FEATURES)}] AS raw, class
    FROM training_rows
"""

_SPLIT = f"""
    SELECT *, if(
        5 * (row_number() OVER (ORDER BY md5('2:' || row_id), row_id) - 1) < count(*) OVER (),
        'test', 'train'
    ) AS split
    FROM ({_EXAMPLES})
    WHERE class IN (0, 1) AND len([v FOR v IN raw IF isfinite(v)]) = {len(FEATURES)}
"""


def _feature_stats_sql(rows: str) -> str:
    return f"""
    SELECT i, count(v) AS n_present, count(*) - count(v) AS n_missing,
        if(min(v) = max(v), min(v), avg(v)) AS mean, if(min(v) = max(v), 0, stddev_pop(v)) AS std,
        min(v) AS min_value, max(v) AS max_value
    FROM (
        SELECT unnest([if(isfinite(v), v, NULL) FOR v IN raw]) AS v,
            generate_subscripts(raw, 1) AS i
        FROM ({rows})
    ) GROUP BY i
    """


def _with_feature_stats_sql(rows: str, fitted_on: str) -> str:
    return f"""
    SELECT *, (SELECT list(mean ORDER BY i) FROM ({_feature_stats_sql(fitted_on)})) AS means,
        (SELECT list(if(std = 0, 1, std) ORDER BY i) FROM ({_feature_stats_sql(fitted_on)})) AS scales
    FROM ({rows})
    """


def _standardized_sql(fitted_on: str = _SPLIT) -> str:
    return f"""
    SELECT row_id, block, class, split,
        list_transform(raw, lambda v, i: (v - means[i]) / scales[i]) AS features
    FROM ({_with_feature_stats_sql(_SPLIT, fitted_on)})
    """


def _nearest_neighbors_sql(rows: str, may_pair: str, k: int) -> str:
    """Each row a of ``rows`` with ``p`` and its ``nearest`` rows b, nearest first."""
    indices = range(1, len(FEATURES) + 1)
    manhattan = " + ".join(f"abs(a.z{i} - b.z{i})" for i in indices)
    squared = " + ".join(f"(a.z{i} - b.z{i}) * (a.z{i} - b.z{i})" for i in indices)
    return f"""
    WITH points AS MATERIALIZED (
        SELECT *, {", ".join(f"features[{i}] AS z{i}" for i in indices)} FROM ({rows})
    )
    FROM (
        SELECT a.p, a.row_id, arg_min(
            {{row_id: b.row_id, class: b.class}},
            (round(if(a.p = 1, {manhattan}, sqrt({squared})), 9), b.row_id), {k}
        ) AS nearest
        FROM (SELECT *, unnest([1, 2]) AS p FROM points) a JOIN points b ON {may_pair}
        GROUP BY a.p, a.row_id
    ) JOIN points USING (row_id)
    """


def _majority_vote_sql(k: str) -> str:
    return f"(list_avg([n.class FOR n IN nearest[1:{k}]]) > 0.5)::INT"


FEATURE_PROFILE = f"""
    SELECT {list(FEATURES)}[i] AS feature, * EXCLUDE (i) FROM ({_feature_stats_sql(_EXAMPLES)})
"""

MEAN_FILLED_FEATURES = f"""
    SELECT row_id, list_transform(raw, lambda v, i: if(isfinite(v), v, means[i])) AS features,
        (list_count(features) - len([v FOR v IN raw IF isfinite(v)]))::INT AS n_filled, class
    FROM ({_with_feature_stats_sql(_EXAMPLES, _EXAMPLES)})
"""

STANDARDIZED_FEATURES = f"SELECT row_id, features, class FROM ({_standardized_sql()})"

TRAIN_TEST_SPLIT = f"SELECT row_id, class, split FROM ({_SPLIT})"

_TRAIN = f"FROM ({_SPLIT}) WHERE split = 'train'"

STANDARDIZED_ON_TRAIN = (
    f"SELECT row_id, split, features FROM ({_standardized_sql(_TRAIN)})"
)

STRATIFIED_FOLDS = f"""
    WITH dealt AS (
        SELECT row_id, class, (row_number() OVER (ORDER BY first_id, row_id) - 1) % 10 AS fold
        FROM (SELECT *, min(row_id) OVER (PARTITION BY class) AS first_id FROM ({_TRAIN}))
    )
    SELECT row_id, class, fold::INT AS fold
    FROM (SELECT row_id, class, row_number() OVER (ORDER BY class, row_id) AS n FROM dealt)
    JOIN (SELECT fold, row_number() OVER (ORDER BY class, fold) AS n FROM dealt) USING (n)
"""

_TEST_NEIGHBORS = _nearest_neighbors_sql(
    _standardized_sql(), "a.split = 'test' AND b.split = 'train'", 5
)

KNN_PREDICTIONS = f"""
    SELECT p, row_id, [n.row_id FOR n IN nearest] AS neighbor_ids, {_majority_vote_sql("5")} AS prediction, class
    FROM ({_TEST_NEIGHBORS})
"""

ACCURACY_BY_BLOCK = f"""
    SELECT block, count(*) AS n_rows, count(*) FILTER (class < prediction) AS n_false_positive,
        count(*) FILTER (class > prediction) AS n_false_negative,
        avg((class = prediction)::INT) AS accuracy
    FROM (SELECT *, {_majority_vote_sql("5")} AS prediction FROM ({_TEST_NEIGHBORS}) WHERE p = 2) GROUP BY block
"""

_EXAMPLES_WITH_FOLDS = (
    f"FROM ({_standardized_sql()}) JOIN ({STRATIFIED_FOLDS}) USING (row_id, class)"
)
_FOLD_NEIGHBORS = _nearest_neighbors_sql(_EXAMPLES_WITH_FOLDS, "a.fold <> b.fold", 10)

KNN_FOLD_SCORES = f"""
    WITH scores AS (
        SELECT (2 * k + p - 3)::INT AS candidate_id, fold, k::INT AS k, p, count(*) AS n_rows,
            count(*) FILTER (class = {_majority_vote_sql("k")}) AS n_correct
        FROM (SELECT *, unnest(range(1, 11)) AS k FROM ({_FOLD_NEIGHBORS}))
        GROUP BY ALL
    ),
    means AS (
        SELECT *, avg(n_correct / n_rows) OVER (PARTITION BY candidate_id) AS mean_accuracy
        FROM scores
    )
    SELECT *, rank() OVER (ORDER BY round(mean_accuracy, 12) DESC, candidate_id) = 1 AS is_best
    FROM means
"""

LAUNCH_FEATURE_MATRIX = f"""
    WITH launch_table AS MATERIALIZED ({LAUNCH_TABLE}),
    texts AS (
        SELECT flight_number, unnest([1, 2, 3, 4]) AS place,
            unnest([orbit, launch_site, landing_pad, serial]) AS value
        FROM launch_table
    ),
    numbered AS (
        SELECT flight_number, 9 + dense_rank() OVER (ORDER BY place, value) AS feature_no
        FROM texts WHERE value IS NOT NULL
    ),
    listed AS (
        SELECT flight_number, list(feature_no ORDER BY feature_no) AS own FROM numbered GROUP BY ALL
    )
    SELECT flight_number, starts_with(outcome, 'True')::INT AS class,
        list_transform(
            [flight_number::DOUBLE, payload_mass, flights, grid_fins::INT, reused::INT, legs::INT,
                block, reused_count, longitude, latitude],
            lambda x: CASE WHEN isfinite(x) THEN x END
        ) AS numbers,
        coalesce(own, []) AS indicators,
        (SELECT coalesce(max(feature_no), 9) + 1 FROM numbered) AS n_features
    FROM launch_table LEFT JOIN listed USING (flight_number)
"""
