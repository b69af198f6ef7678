"""Models that flag records for editors to review: missing access classes, outlier shapes and anomalous edits."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landweave.functions import geometry as geo
from landweave.operators.layers import filter_valid_features
from landweave.operators.numbering import add_row_numbers
from landweave.operators.relational import add_null_columns, union_by_name
from landweave.operators.skew import join_lookup
from landweave.plans.acreage import ACCESS_CLASSES
from landweave.schemas import GEOMETRY
from landweave.sources.scratch import materialize

CLASSES = list(ACCESS_CLASSES.values())
FEATURE_COLUMNS = ["p_des_tp", "own_type", "county", "owner_level", "manager_level"]
HOLDOUT_MODULUS = 5
# Pseudo-count added to every class, so the model includes classes absent from the training data.
PRIOR_WEIGHT = 0.01
REGULARIZATION_WEIGHT = 4

NUM_SHAPE_CLUSTERS = 8
CONVERGENCE_TOLERANCE = 0.002

# Edit metrics and their tolerances; values within tolerance count as no change.
EDIT_MEASURES = {"area_change": 0.001, "moved_metres": 0.1, "vertex_change": 0.01}
BASELINE_QUANTILE = 0.9


def build_access_examples(unit: DataFrame, agency: DataFrame) -> DataFrame:
    """Return each unit's features (``traits``), class ``label`` if known, and dataset split (``role``)."""
    for key, level in (("agncy_id", "owner_level"), ("mng_ag_id", "manager_level")):
        unit = join_lookup(
            unit,
            agency.selectExpr(f"agncy_id AS {key}", f"agncy_lev AS {level}"),
            [key],
        )
    features = ", ".join(
        f"concat_ws('=', '{name}', {name})" for name in FEATURE_COLUMNS
    )
    labelled = unit.withColumn(
        "label", F.nullifzero(F.array_position(F.lit(CLASSES), F.col("access_typ"))) - 1
    )
    split = f"CASE WHEN label IS NULL THEN 'unlabelled' WHEN unit_id % {HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END"
    return labelled.selectExpr(
        "unit_id",
        f"{split} AS role",
        "access_typ",
        "label",
        f"array({features}) AS traits",
    )


def train_access_model(examples: DataFrame) -> PipelineModel | None:
    """Fit a multinomial logistic regression on the training split, or return None if it is empty.

    Identical examples are first aggregated into one weighted row to keep iterations cheap.
    """
    weighted = materialize(
        examples.where("role = 'train'").groupBy("traits", "label").count()
    )
    train_size = weighted.agg(F.sum("count")).first()[0]
    if not train_size:
        return None
    priors = examples.sparkSession.range(len(CLASSES), numPartitions=1)
    priors = priors.selectExpr(
        "array() AS traits", "id AS label", f"{PRIOR_WEIGHT}D AS count"
    )
    vocab_size = weighted.select(F.explode("traits")).distinct().count()
    encoder = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=vocab_size
    )
    regression = LogisticRegression(
        family="multinomial",
        weightCol="count",
        regParam=REGULARIZATION_WEIGHT / train_size,
        standardization=False,
    )
    return Pipeline(stages=[encoder, regression]).fit(weighted.unionByName(priors))


def predict_access(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Predict each unit's most likely access class and its probability; both are null if ``model`` is None."""
    base_columns = ["unit_id", "role", "access_typ"]
    if model is None:
        return add_null_columns(
            examples.select(base_columns),
            {"predicted_access": "string", "confidence": "double"},
        )
    # Round so that ties resolve to the first class regardless of floating-point summation order.
    probabilities = F.transform(vector_to_array("probability"), lambda p: F.round(p, 4))
    scored = model.transform(examples).select(
        *base_columns, probabilities.alias("chances")
    )
    argmax = F.expr("int(array_position(chances, array_max(chances)))")
    predicted = F.element_at(F.lit(CLASSES), argmax).alias("predicted_access")
    return scored.select(
        *base_columns, predicted, F.array_max("chances").alias("confidence")
    )


def cluster_shapes(
    holding: DataFrame, num_clusters: int = NUM_SHAPE_CLUSTERS
) -> DataFrame:
    """Cluster valid holdings with k-means on standardised log area, log vertex count and compactness.

    Produces ``num_clusters`` clusters unless there are fewer distinct shapes.
    """
    measured = filter_valid_features(holding).select(
        "holding_id", geo.measure(geo.transform(GEOMETRY)).alias("shape")
    )
    shape_metrics = materialize(
        measured.selectExpr(
            "holding_id",
            f"shape.area / {geo.SQUARE_METRES_PER_ACRE}D AS acres",
            "shape.vertices",
            "coalesce(try_divide(4 * pi() * shape.area, pow(shape.length, 2)), 0) AS compactness",
        )
    )
    if shape_metrics.isEmpty():
        return add_null_columns(shape_metrics, {"cluster": "int"})
    features = F.expr("array(ln(greatest(acres, 1e-30)), ln(vertices), compactness)")
    unscaled = shape_metrics.withColumn("raw", array_to_vector(features))
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(unscaled)
        .transform(unscaled)
    )
    model = KMeans(k=num_clusters, seed=1, maxIter=300, tol=CONVERGENCE_TOLERANCE).fit(
        scaled
    )
    points = scaled.withColumn("point", vector_to_array("features"))
    centres = [
        centre.tolist()
        for centre, size in zip(model.clusterCenters(), model.summary.clusterSizes)
        if size
    ]
    # Outliers or many duplicate rows can leave a cluster empty. Reseed it at the point farthest from its centre.
    while len(centres) < num_clusters:
        farthest = points.agg(
            F.max(
                F.struct(
                    _nearest_centroid(centres)["distance"].alias("distance"), "point"
                )
            )
        ).first()[0]
        if farthest.distance < 1e-18:
            break
        centres = _fit_centroids(points, [*centres, farthest.point])
    return points.select(
        *shape_metrics.columns, _nearest_centroid(centres)["cluster"].alias("cluster")
    )


def _nearest_centroid(centres: list[list[float]]) -> Column:
    """Return the ``cluster`` whose centre is nearest to the row's ``point``, and the squared ``distance`` to it."""
    distances = (
        sum((F.col("point")[axis] - value) ** 2 for axis, value in enumerate(centre))
        for centre in centres
    )
    candidates = (
        F.struct(dist.alias("distance"), F.lit(i).alias("cluster"))
        for i, dist in enumerate(distances)
    )
    return F.array_min(F.array(*candidates))


def _fit_centroids(points: DataFrame, centres: list[list[float]]) -> list[list[float]]:
    """Run Lloyd's algorithm from the given centres until convergence."""
    while True:
        clusters = points.groupBy(_nearest_centroid(centres)["cluster"])
        means = sorted(
            clusters.agg(
                *(F.avg(F.col("point")[axis]) for axis in range(len(centres[0])))
            ).collect()
        )
        max_shift = max(
            math.dist(centres[cluster_id], mean) for cluster_id, *mean in means
        )
        centres = [mean for _, *mean in means]
        if max_shift <= CONVERGENCE_TOLERANCE:
            return centres


def compute_edit_metrics(holding: DataFrame, edits: DataFrame) -> DataFrame:
    """Compute each edit's area change, vertex change and displacement in metres from the parcel's previous version.

    Changes are absolute natural log ratios, and an update to a null geometry is treated as empty.
    Metrics are null for deletes and for parcels that previously had no area.
    """
    geometry = F.when(
        ~F.col("op").eqNullSafe("delete"), F.coalesce(GEOMETRY, geo.empty())
    )
    projected = geo.transform(geo.repair(geometry)).alias("projected")
    versions = union_by_name(holding, edits).select(
        "holding_id", "edited_at", "edit_id", "op", projected
    )
    measured = versions.withColumns(
        {"size": geo.measure("projected"), "box": geo.bounds("projected")}
    )
    state = "struct(size.area, size.vertices, (box.xmin + box.xmax) / 2 AS x, (box.ymin + box.ymax) / 2 AS y) AS state"
    states = materialize(
        measured.selectExpr(
            "holding_id", "edited_at", "edit_id", "op", state
        ).distinct()
    )
    # Self-join on consecutive row numbers to get the previous version without skew from heavily edited parcels.
    numbered = add_row_numbers(states, ["holding_id", "edited_at", "edit_id"], "turn")
    previous = numbered.selectExpr(
        "holding_id", "turn + 1 AS turn", "state AS before"
    ).where("before.area > 0")
    paired = numbered.where("edit_id IS NOT NULL").join(
        previous, ["holding_id", "turn"], "left"
    )
    return paired.selectExpr(
        "edit_id",
        "holding_id",
        "op",
        "abs(ln((state.area + 1) / (before.area + 1))) AS area_change",
        "hypot(state.x - before.x, state.y - before.y) AS moved_metres",
        "abs(ln((state.vertices + 1) / (before.vertices + 1))) AS vertex_change",
    )


def compute_baseline_thresholds(metrics: DataFrame) -> dict[str, float]:
    """Return each metric's approximate 90th percentile over edits that change a geometry, floored at its tolerance.

    Unlike a variance, a percentile is robust to the outliers it is meant to detect.
    """
    changed = metrics.where(
        " OR ".join(f"{name} > {tol}" for name, tol in EDIT_MEASURES.items())
    )
    quantiles = changed.agg(
        *(F.percentile_approx(name, BASELINE_QUANTILE) for name in EDIT_MEASURES)
    ).first()
    return {
        name: max(tol, quantile or 0)
        for (name, tol), quantile in zip(EDIT_MEASURES.items(), quantiles)
    }


def rank_suspect_edits(metrics: DataFrame) -> DataFrame:
    """Add each edit's anomaly ``score``, top contributing metric (``reason``) and ``review_rank``.

    The score is the L2 norm of the metrics divided by their baseline thresholds: 0 for no change,
    about 1 at the threshold, and 100 at a hundred times the threshold.
    """
    metrics = materialize(metrics)
    ratios = {
        name: f"coalesce({name}, 0) / {limit}D"
        for name, limit in compute_baseline_thresholds(metrics).items()
    }
    sum_of_squares = " + ".join(f"pow({ratio}, 2)" for ratio in ratios.values())
    ratio_structs = ", ".join(
        f"struct({ratio} AS ratio, '{name}' AS name)" for name, ratio in ratios.items()
    )
    scored = metrics.selectExpr("*", f"round(sqrt({sum_of_squares}), 4) AS score")
    with_reason = scored.selectExpr(
        "*", f"if(score > 0, greatest({ratio_structs}).name, NULL) AS reason"
    )
    return add_row_numbers(with_reason, [F.desc("score"), "edit_id"], "review_rank")
