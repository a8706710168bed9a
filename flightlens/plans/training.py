"""The training job: sample, enrich, clean, engineer, encode, split, train, evaluate, save.

All runs of one job over the same inputs share a folder under the shared checkpoint root. Each run writes a version of
its own in there:

* ``models/feature_pipeline`` -- cleaning statistics, engineering, vocabularies, bucketing, assembly, scaling and the
  forests' short form of the features, as one ``PipelineModel``;
* ``models/<name>`` -- the two classifiers and two regressors;
* ``scored`` -- the enriched raw test rows with every model's output.

``manifest.json`` beside the versions names the one in use, with its settings, stage counts, duplicate count, label
summary and metrics. It is replaced in one step once a version is complete, so a run that stops half-way leaves the
former models in use.

Splitting uses a hash of the row's id and the seed, not a per-partition random stream: the split is the same however the
input is partitioned, a re-executed task after a lost executor reproduces it, and exact copies of a flight always fall on
the same side (no copy of a test row is trained on). Random forests draw their samples by a row's place among the
partitions, so rows are dealt and ordered by their content alone, over as many partitions as their number asks for: the
same rows give the same forests on any cluster.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import clean, encoding, enrich, evaluate, models as mdl, profile, sampling
from flightlens.operators.features import INDEX_SUFFIX, SCALED_FEATURES, TREE_FEATURES, TreeFeatures, feature_pipeline, stage_of
from flightlens.operators.scoring import PIPELINE_INPUTS
from flightlens.plans import workspace
from flightlens.sources.tables import FlightTables

CODE_VERSION = "5"
SPLIT = "SPLIT"
TRAIN, TEST = "train", "test"
#: Rows in each partition that models are trained on. Every partition adds its own statistics of all tree nodes to the
#: shuffle, so there should be few.
ROWS_A_PARTITION = 1_000_000
LEAST_PARTITIONS = 12
#: Saves and counts that run at once beside the fits and the scoring.
SIDE_STEPS = 4
#: Bytes of code. Java only interprets longer methods, and encoding a flight in one method takes more; with this limit
#: Spark splits it up.
LARGEST_COMPILED_METHOD = 8000

IDS = ["FLIGHT_ID", "FLIGHT_NUMBER", "YEAR", "MONTH"]
USED_COLUMNS = list(dict.fromkeys([*IDS, *PIPELINE_INPUTS, *enrich.ENRICHED_EXTRA_COLUMNS]))
PREDICTION_COLUMNS = [
    "FLIGHT_ID", "FLIGHT_NUMBER", "DEPARTURE_DELAY", "ARRIVAL_DELAY",
    "DEPARTURE_DELAYED", "ARRIVAL_DELAYED",
    "DEPARTURE_DELAYED_PROBABILITY", "DEPARTURE_DELAYED_PRED",
    "ARRIVAL_DELAYED_PROBABILITY", "ARRIVAL_DELAYED_PRED",
    "PREDICTED_DEPARTURE_DELAY", "PREDICTED_ARRIVAL_DELAY",
]


class NothingToTrainOn(ValueError):
    """No row is left on the training side of the split."""


@dataclass(frozen=True)
class TrainingConfig:
    """Settings of one training job.

    ``sample_fraction`` None trains on every flight; ``fit_on`` 'all' fits
    the feature pipeline on all rows before the split (the standard job),
    'train' on train rows only. ``with_mean`` False scales without centring,
    which keeps the wide one-hot vectors sparse; the models are unaffected
    (logistic regression has an intercept, and tree splits are
    shift-invariant), and centred values are reported by ``standard_scale``.
    ``test_months`` takes the latest so many calendar months as test rows
    instead of a random share. ``score_all`` also scores the train rows.
    """

    name: str
    sample_fraction: float | None = None
    feature_set: str = "all"
    fit_on: str = "all"
    with_mean: bool = False
    seed: int = 42
    train_weight: float = 0.8
    test_months: int | None = None
    threshold: float = 0.0
    score_all: bool = False
    model_names: tuple[str, ...] = tuple(mdl.MODEL_NAMES)

    def digest(self) -> str:
        return hashlib.sha1(json.dumps(asdict(self), sort_keys=True).encode()).hexdigest()[:12]


# All flights, pipeline fitted before the split: the setting of the model queries.
ALL_FLIGHTS = TrainingConfig("all_flights")
# The standard training job: a 25 % Bernoulli sample of flights.
SAMPLED = TrainingConfig("sampled", sample_fraction=0.25)
# No post-flight features; cleaning, vocabularies and scaling fitted on train rows only.
LEAK_FREE = TrainingConfig("leak_free", feature_set="leak_free", fit_on="train")
# The same, tested on the three latest months.
LATER_MONTHS = TrainingConfig("later_months", feature_set="leak_free", fit_on="train", test_months=3)
# All flights, with the predictions of the train rows as well.
EVERY_ROW = TrainingConfig("every_row", score_all=True)


def with_hash_split(df: DataFrame, train_weight: float = 0.8, seed: int = 42, key: str = "FLIGHT_ID") -> DataFrame:
    """Add SPLIT = 'train' / 'test' from a uniform hash of ``key`` and ``seed``."""
    u = (F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return df.withColumn(SPLIT, F.when(u < F.lit(train_weight), F.lit(TRAIN)).otherwise(F.lit(TEST)))


def with_month_split(df: DataFrame, test_months: int) -> DataFrame:
    """Add SPLIT = 'test' for the latest ``test_months`` calendar months that ``df`` has, 'train' for all before."""
    month = F.col("YEAR") * 12 + F.col("MONTH")
    latest = [r[0] for r in df.select(month.alias("month")).distinct().orderBy(F.desc("month")).limit(test_months).collect()]
    return df.withColumn(SPLIT, F.when(month >= F.lit(min(latest, default=0)), F.lit(TEST)).otherwise(F.lit(TRAIN)))


#: What trees split flights on most, by feature set.
ALIKE_IN = {
    "all": ["ARRIVAL_DELAY", "DEPARTURE_DELAY", "DISTANCE"],
    "leak_free": ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE"],
}


def arranged(df: DataFrame, rows: int, alike_in: list[str], key: str = "FLIGHT_ID") -> DataFrame:
    """Deal ``df`` to partitions and order it inside them by nothing but the rows' content and number.

    Flights alike in ``alike_in`` come one after another. They belong to the same tree nodes, so a forest adds to few
    statistics at a time and is trained much faster.
    """
    parts = max(LEAST_PARTITIONS, -(-rows // ROWS_A_PARTITION))
    return df.repartition(parts, key).sortWithinPartitions(*alike_in, key, F.xxhash64(*df.columns))


@dataclass
class TrainingRun:
    spark: SparkSession
    folder: str
    config: TrainingConfig
    pipeline: PipelineModel
    models: mdl.DelayModels
    manifest: dict = field(default_factory=dict)
    reused: bool = False

    def scored(self) -> DataFrame:
        """``PREDICTION_COLUMNS`` and SPLIT of the scored rows, and in RAW the enriched row as it was before cleaning."""
        return self.spark.read.parquet(f"{self.folder}/scored")

    def test_rows(self) -> DataFrame:
        return self.scored().where(F.col(SPLIT) == TEST).select("RAW.*")

    def predictions(self) -> DataFrame:
        return self.scored().where(F.col(SPLIT) == TEST).drop("RAW", SPLIT)

    def regressors(self) -> mdl.DelayModels:
        return mdl.DelayModels(rf_departure=self.models.rf_departure, rf_arrival=self.models.rf_arrival)

    def metrics(self) -> DataFrame:
        return evaluate.metric_rows(self.spark, [(k, v) for k, v in self.manifest["metrics"]])


def job_folder(spark: SparkSession, tables: FlightTables, cfg: TrainingConfig) -> str:
    inputs = tables.fingerprint(["flights", "airlines", "airports"])
    return workspace.job_folder(spark, "training", cfg.name, f"{inputs}-{cfg.digest()}-v{CODE_VERSION}")


def split_flights(tables: FlightTables, cfg: TrainingConfig) -> tuple[DataFrame, DataFrame]:
    """The flights that ``cfg`` takes, and the same with their lookups and with SPLIT."""
    flights = tables.flights()
    sampled = flights if cfg.sample_fraction is None else sampling.sample_rows(flights, cfg.sample_fraction, cfg.seed)
    enriched = enrich.enrich_flights(sampled, tables.airlines(), tables.airports()).select(*USED_COLUMNS)
    if cfg.test_months is None:
        return sampled, with_hash_split(enriched, cfg.train_weight, cfg.seed)
    return sampled, with_month_split(enriched, cfg.test_months)


def _sides(split: DataFrame) -> dict[str, int]:
    return split.agg(F.count(F.lit(1)).alias("joined"), F.count_if(F.col(SPLIT) == TRAIN).alias("train")).first().asDict()


def _stages(original: int, sampled: int, sides: dict[str, int]) -> list[list]:
    joined, train = sides["joined"], sides["train"]
    return [["original", original], ["sampled", sampled], ["joined", joined], ["train", train], ["test", joined - train]]


def count_stages(spark: SparkSession, tables: FlightTables | str, cfg: TrainingConfig = SAMPLED) -> DataFrame:
    """Rows at each stage of the training job for ``cfg``, without training."""
    tables = FlightTables(spark, tables) if isinstance(tables, str) else tables
    sampled, split = split_flights(tables, cfg)
    return spark.createDataFrame(_stages(tables.flights().count(), sampled.count(), _sides(split)), "stage string, rows bigint")


def _fit_models(train: DataFrame, cfg: TrainingConfig) -> mdl.DelayModels:
    """Fit the models side by side, so that one keeps the cores busy while another waits for its next pass."""
    estimators = {name: est for name, est in mdl.estimators(cfg.seed).items() if name in cfg.model_names}
    with ThreadPoolExecutor(max(1, len(estimators))) as pool:
        fits = {name: pool.submit(inheritable_thread_target(train.sparkSession)(est.fit), train) for name, est in estimators.items()}
        return mdl.DelayModels(**{name: fit.result() for name, fit in fits.items()})


def train(spark: SparkSession, tables: FlightTables | str, cfg: TrainingConfig = SAMPLED) -> TrainingRun:
    """Run the whole training job for ``cfg``, save its outputs as a new version and put that in use.

    ``tables`` may be the folder that holds them as Parquet.
    """
    with workspace.setting(spark, "spark.sql.codegen.hugeMethodLimit", LARGEST_COMPILED_METHOD), ThreadPoolExecutor(SIDE_STEPS) as pool:
        return _train(spark, tables, cfg, lambda step, *given: pool.submit(inheritable_thread_target(spark)(step), *given))


def _train(spark: SparkSession, tables: FlightTables | str, cfg: TrainingConfig, beside: Callable[..., Future]) -> TrainingRun:
    """The job itself; ``beside`` starts a step that the next ones need not wait for, such as a save or a count."""
    tables = FlightTables(spark, tables) if isinstance(tables, str) else tables
    job = job_folder(spark, tables, cfg)
    version = uuid.uuid4().hex
    folder = f"{job}/{version}"
    reports = set(cfg.model_names) == set(mdl.MODEL_NAMES)
    sampled, split = split_flights(tables, cfg)
    rows = sampled.count()
    prepared = arranged(split, rows, ALIKE_IN[cfg.feature_set]).persist(StorageLevel.MEMORY_AND_DISK)
    counts = _sides(prepared)
    if not counts["train"]:
        prepared.unpersist()
        raise NothingToTrainOn(f"{tables.base_dir}: all {counts['joined']} flights are test rows")

    fit_rows = prepared if cfg.fit_on == "all" else prepared.where(F.col(SPLIT) == TRAIN)
    pipeline = feature_pipeline(cfg.feature_set, with_mean=cfg.with_mean).fit(fit_rows)
    layout = encoding.layout(pipeline)
    short = TreeFeatures([layout.size(c) for c in layout.categorical], len(layout.numeric), counts["train"] >= TreeFeatures.BASE,
                         [c + INDEX_SUFFIX for c in layout.categorical])
    pipeline = PipelineModel([*pipeline.stages, short])
    cleaned = stage_of(pipeline, clean.RobustCleanerModel).transform(prepared)
    labels = [mdl.LABELS[name] for name in cfg.model_names]
    features = mdl.with_targets(pipeline.transform(prepared.where(F.col(SPLIT) == TRAIN)), cfg.threshold)
    inputs = dict.fromkeys(mdl.FEATURES[name] for name in cfg.model_names)
    features = features.select(*dict.fromkeys(labels), *inputs).persist(StorageLevel.MEMORY_AND_DISK)
    to_score = prepared if cfg.score_all else prepared.where(F.col(SPLIT) == TEST)
    scored = mdl.with_targets(pipeline.transform(to_score.withColumn("RAW", F.struct(*USED_COLUMNS))), cfg.threshold)

    saves = [beside(pipeline.save, f"{folder}/models/feature_pipeline")]
    original = beside(tables.flights().count)
    duplicates = beside(lambda: profile.duplicate_count(sampled).first().asDict() if reports else {"rows": rows})
    label_summary = beside(lambda: [list(r) for r in profile.describe_column(cleaned, "ARRIVAL_DELAY").collect()])
    models = _fit_models(features, cfg)
    features.unpersist()

    scored = mdl.predict(scored, models)
    saves += [beside(models.get(name).save, f"{folder}/models/{name}") for name in cfg.model_names]
    scored.select(*[c for c in PREDICTION_COLUMNS if c in scored.columns], SPLIT, "RAW").write.parquet(f"{folder}/scored")

    run = TrainingRun(spark, folder, cfg, pipeline, models)
    metrics = evaluate.metrics_frame(spark, run.predictions(), include_correlations=cfg.feature_set == "all").collect() if reports else []
    for save in saves:
        save.result()
    run.manifest = {
        "version": version,
        "config": asdict(cfg),
        "stage_counts": _stages(original.result(), rows, counts),
        "duplicates": duplicates.result(),
        "label_summary": label_summary.result(),
        "metrics": [[r["metric"], r["value"]] for r in metrics],
    }
    prepared.unpersist()
    workspace.write_text(spark, f"{job}/manifest.json", json.dumps(run.manifest))
    return run


def load(spark: SparkSession, tables: FlightTables | str, cfg: TrainingConfig = SAMPLED) -> TrainingRun | None:
    """The run in use for ``cfg`` and the current inputs, or None if none was completed yet."""
    tables = FlightTables(spark, tables) if isinstance(tables, str) else tables
    job = job_folder(spark, tables, cfg)
    text = workspace.read_text(spark, f"{job}/manifest.json")
    if text is None:
        return None
    manifest = json.loads(text)
    folder = f"{job}/{manifest['version']}"
    models = mdl.DelayModels()
    for name in cfg.model_names:
        setattr(models, name, mdl.MODEL_CLASSES[name].load(f"{folder}/models/{name}"))
    pipeline = PipelineModel.load(f"{folder}/models/feature_pipeline")
    return TrainingRun(spark, folder, cfg, pipeline, models, manifest, reused=True)


def ensure(spark: SparkSession, tables: FlightTables | str, cfg: TrainingConfig = SAMPLED, only: tuple[str, ...] = ()) -> TrainingRun:
    """Reuse the complete saved run for these inputs and settings, else train one.

    ``only`` names the models that are needed. If no run of all models is saved, just these are trained, on the same rows
    and with the same seeds, so they predict the same; such a run has no metrics.
    """
    tables = FlightTables(spark, tables) if isinstance(tables, str) else tables
    run = load(spark, tables, cfg)
    if run is None and only:
        cfg = replace(cfg, model_names=only)
        run = load(spark, tables, cfg)
    return run or train(spark, tables, cfg)
