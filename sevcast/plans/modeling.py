"""Feature preparation, training and scoring jobs of the severity model."""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevcast.operators import evaluation as ev
from sevcast.operators import importance
from sevcast.operators.features import SOURCE_NAMES, FeatureEncoder, category_counts, minmax_table, save_vocabulary
from sevcast.operators.incidents import (canonical_incidents, complete_incidents, label_of, read_curated, upsert_latest,
                                          weight_of)
from sevcast.operators.mlp_training import TrainParams, TrainResult, inference_state, train_network
from sevcast.operators.model import SeverityModel, registered_path
from sevcast.operators.sampling import stratified_split
from sevcast.session import ensure_utc, new_work_dir, path_exists, shared_root
from sevcast.sources.tables import read_table
from sevcast.sources.versions import newest_version, write_version


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete canonical incident rows, keeping record_no and exported_at."""
    ensure_utc(spark)
    raw = read_table(spark, data_dir, "incident_records")
    return complete_incidents(canonical_incidents(raw)).withColumn("record_no", F.col("incident_id"))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabularies of crime type, area and victim sex, indexed by falling frequency; saved as encoders read them."""
    counts = save_vocabulary(category_counts(complete_rows(spark, data_dir)), new_work_dir(spark, "vocabulary"))
    names = F.create_map(*[x for k, v in SOURCE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return counts.select(F.element_at(names, F.col("column_name")).alias("column_name"),
                         "category", "rows", "category_index")


INDEX_CATEGORIES_SQL = """
  WITH k AS (SELECT * FROM incident_records
    WHERE coalesce(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p'), try_strptime(date_rptd, '%Y-%m-%d')) IS NOT NULL
      AND coalesce(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p'), try_strptime(date_occ, '%Y-%m-%d')) IS NOT NULL
      AND time_occ IS NOT NULL AND vict_age IS NOT NULL AND crm_cd_desc IS NOT NULL AND area_name IS NOT NULL
      AND vict_sex IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND part_1_2 IS NOT NULL
      AND NOT isnan(lat) AND NOT isnan(lon)),
  c AS (SELECT 'crm_cd_desc' AS column_name, crm_cd_desc AS category, count(*) AS rows FROM k GROUP BY 2
        UNION ALL SELECT 'area_name', area_name, count(*) FROM k GROUP BY 2
        UNION ALL SELECT 'vict_sex', vict_sex, count(*) FROM k GROUP BY 2)
  SELECT column_name, category, rows,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, category) - 1 AS INTEGER) AS category_index
  FROM c"""


def _fitted(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FeatureEncoder]:
    rows = complete_rows(spark, data_dir)
    return rows, FeatureEncoder.fit(rows)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot blocks (k - 1 slots) of crime type, area and victim sex per complete row."""
    rows, enc = _fitted(spark, data_dir)
    return enc.encode_blocks(rows).select("record_no", "exported_at", "crime_block", "area_block", "sex_block")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled feature vector (seven numbers and three one-hot blocks) per complete row."""
    rows, enc = _fitted(spark, data_dir)
    return enc.encode(rows, out="raw_features", scaled=False).select("record_no", "exported_at", "raw_features")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-slot minimum and maximum of the assembled vectors: the unit-scaling state."""
    _, enc = _fitted(spark, data_dir)
    return minmax_table(spark, enc)


def prepare_features(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Clean, fit and encode the export; replace the feature table at ``table`` and return the new one.

    The encoder is saved with each version of the table, so later scoring applies the same vocabularies and ranges.
    """
    def write(folder: str) -> None:
        enc = FeatureEncoder.fit(rows)
        enc.save(spark, f"{folder}/encoder")
        enc.encode(rows).select("record_no", "features", F.col("part_code").alias("part_1_2")).write.parquet(f"{folder}/features")

    # The cleaned rows feed two fitting passes and the encoding pass; keep them
    # for the duration of the job instead of parsing the export three times.
    rows = complete_incidents(canonical_incidents(raw)).withColumn("record_no", F.col("incident_id")).persist()
    try:
        return spark.read.parquet(f"{write_version(spark, table, write)}/features")
    finally:
        rows.unpersist()


def read_features(spark: SparkSession, table: str) -> tuple[DataFrame, FeatureEncoder]:
    """The newest complete feature table at ``table``, and the encoder that made it."""
    newest = newest_version(spark, table)
    if newest is None:
        raise FileNotFoundError(f"no feature table has been written to {table}")
    return spark.read.parquet(f"{newest}/features"), FeatureEncoder.load(spark, f"{newest}/encoder")


def prepare_incident_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled feature vector and raw Part 1-2 code of every complete export row; replaces the shared feature table."""
    ensure_utc(spark)
    return prepare_features(spark, read_table(spark, data_dir, "incident_records"), f"{shared_root(spark)}/sevcast/incident_features")


def refresh_round(spark: SparkSession, extract: DataFrame, curated: str, table: str) -> dict:
    """Merge one extract into the curated records, replace the feature table, and count what changed."""
    newest = lambda df, name: df.groupBy("record_no").agg(F.max("exported_at").alias(name))
    old = newest(read_curated(spark, curated), "old") if path_exists(spark, curated) else newest(extract.limit(0), "old")
    # Counted before the merge replaces the files that this reads.
    changes = newest(extract, "new").join(old, "record_no", "left").agg(
        F.count_if(F.col("old").isNull()).alias("new_records"), F.count_if(F.col("new") > F.col("old")).alias("updated_records")).first()
    records = upsert_latest(spark, extract, curated)
    features = prepare_features(spark, records, table).agg(F.count("*").alias("feature_rows"), F.max(F.size("features")).alias("feature_width"))
    return {**changes.asDict(), "records": records.count(), **features.first().asDict()}


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the export year by year, keeping curated records and feature table current; one row of counts per year."""
    ensure_utc(spark)
    out_dir = new_work_dir(spark, "refreshed_features")
    dated = read_table(spark, data_dir, "incident_records").withColumn("year", F.year("exported_at"))
    years = [r[0] for r in dated.select("year").distinct().orderBy("year").collect()]
    rounds = [{"year": y, **refresh_round(spark, dated.where(F.col("year") == y).drop("year"), f"{out_dir}/curated", f"{out_dir}/features")}
              for y in years]
    return spark.createDataFrame(rounds, "year int, new_records bigint, updated_records bigint, records bigint, feature_rows bigint, feature_width int")


def labelled_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    rows = complete_rows(spark, data_dir).withColumn("label", label_of("part_code"))
    return stratified_split(rows, seed=seed)


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of complete labelled incidents keeping class shares in test."""
    return labelled_split(spark, data_dir).select("record_no", "exported_at", "label", "split")


METRICS = ("loss", "accuracy", "precision", "recall", "auc")
HISTORY = "run_id string, epoch int, " + ", ".join(f"{m} double" for m in (*METRICS, *[f"val_{m}" for m in METRICS])) \
    + ", best_epoch boolean"


@dataclass
class TrainedRun:
    """A finished training: its run id and folder, the model, and the split rows it learned from and was tested on."""

    run_id: str
    out_dir: str
    model: SeverityModel
    split: DataFrame

    @property
    def model_path(self) -> str:
        return f"{self.out_dir}/model"


def labelled_rows(raw: DataFrame) -> DataFrame:
    """Complete canonical incidents with their label and class weight."""
    return complete_incidents(canonical_incidents(raw)).withColumn("record_no", F.col("incident_id")) \
        .withColumn("label", label_of("part_code")).withColumn("weight", weight_of("label"))


def fit_model(spark: SparkSession, train_rows: DataFrame, params: TrainParams = TrainParams()) -> tuple[SeverityModel, TrainResult]:
    """Fit the encoding and the network on labelled rows; a stratified fifth of them validates."""
    enc = FeatureEncoder.fit(train_rows)
    inner = enc.encode_compact(stratified_split(train_rows, seed=params.seed + 1, split_col="inner"))
    key = F.xxhash64(F.lit(params.seed), "record_no", "exported_at", "numbers", "slots", "label")
    # Split and encoded once: the training counts these rows, deals them out and takes its validation rows from them.
    keyed = inner.select("inner", "numbers", "slots", "label", "weight", key.alias("_key")).checkpoint(eager=True)
    result = train_network(spark, keyed.where(F.col("inner") == "train"), keyed.where(F.col("inner") == "test"), enc.width, params)
    return SeverityModel(enc, inference_state(result.state)), result


def held_out_metrics(spark: SparkSession, model: SeverityModel, rows: DataFrame) -> dict:
    """Accuracy, precision and recall of class 1 at 0.5, exact ROC AUC and average precision over labelled rows."""
    scored = model.score(spark, rows).select(F.lit("test").alias(ev.RUN), "label", "score")
    counts = ev.score_counts(scored).checkpoint(eager=True)
    running = ev.running_counts(counts)
    row = (ev.class_counts(counts).join(ev.roc_auc(running), ev.RUN).join(ev.average_precision(running), ev.RUN)).first()
    if row is None:
        return {}
    tp, raised, positives = row["tp"], row["tp"] + row["fp"], row["tp"] + row["fn"]
    return {"accuracy": (tp + row["tn"]) / row["rows"], "precision": tp / raised if raised else 0.0,
            "recall": tp / positives if positives else 0.0, "roc_auc": row["roc_auc"], "average_precision": row["average_precision"]}


def train_model(spark: SparkSession, raw: DataFrame, out_dir: str, params: TrainParams = TrainParams()) -> TrainedRun:
    """Split, train and test the network; save the model, the epochs, the run's parameters and its held-out metrics.

    Below ``out_dir``, ``history``, ``runs`` and ``metrics`` are partitioned by run id.
    """
    split = stratified_split(labelled_rows(raw), seed=params.seed).checkpoint(eager=True)
    model, result = fit_model(spark, split.where(F.col("split") == "train"), params)
    model.save(spark, f"{out_dir}/model")
    run_id = uuid.uuid4().hex
    record = {"kept_epoch": result.best_epoch, "stop_epoch": result.stop_epoch, "width": model.width, **asdict(params)}
    epochs = [{"run_id": run_id, **h, "best_epoch": h["epoch"] == result.best_epoch} for h in result.history]
    metrics = held_out_metrics(spark, model, split.where(F.col("split") == "test"))
    for name, rows, schema in (("history", epochs, HISTORY),
                               ("runs", [(run_id, json.dumps(record))], "run_id string, params string"),
                               ("metrics", [(run_id, *m) for m in metrics.items()], "run_id string, metric string, value double")):
        spark.createDataFrame(rows, schema).write.mode("append").partitionBy("run_id").parquet(f"{out_dir}/{name}")
    return TrainedRun(run_id, out_dir, model, split)


def split_quality(spark: SparkSession, model: SeverityModel, split: DataFrame) -> DataFrame:
    """Rows, positives and exact ROC AUC of the model on each split."""
    scored = model.score(spark, split).select(F.col("split").alias(ev.RUN), "record_no", "label", "score")
    running = ev.running_counts(ev.score_counts(scored))
    sizes = scored.groupBy(ev.RUN).agg(F.count("*").alias("rows"),
                                       F.count(F.when(F.col("label") == 1, 1)).alias("positives"))
    return sizes.join(ev.roc_auc(running), ev.RUN, "left").select(
        F.col(ev.RUN).alias("split"), "rows", "positives", "roc_auc")


_TRAINED: dict = {}


def trained_run(spark: SparkSession, data_dir: str) -> TrainedRun:
    """The session's training run over a data folder; the jobs that report on it share one."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _TRAINED:
        ensure_utc(spark)
        _TRAINED[key] = train_model(spark, read_table(spark, data_dir, "incident_records"), new_work_dir(spark, "severity_model"))
    return _TRAINED[key]


def train_severity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the class-weighted network with a stratified hold-out; quality per split."""
    run = trained_run(spark, data_dir)
    return split_quality(spark, SeverityModel.load(spark, run.model_path), run.split)


def train_severity_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch history of the network training: loss, validation loss and AUC, best epoch."""
    history = spark.read.schema(HISTORY).parquet(f"{trained_run(spark, data_dir).out_dir}/history")
    return history.select("epoch", "loss", "val_loss", "val_auc", "best_epoch")


MODEL_NAME = "incident_severity_mlp"


def register_model(versions: DataFrame, run: TrainedRun, path: str, name: str = MODEL_NAME) -> int:
    """Write the registry to a new folder with the run's model added as the next version, in production."""
    version = (versions.where(F.col("name") == name).agg(F.max("version")).first()[0] or 0) + 1
    entry = versions.sparkSession.createDataFrame([(name, version, "Production", run.run_id, run.model_path)],
                                                  "name string, version int, stage string, run_id string, source string")
    versions.unionByName(entry.withColumn("created_at", F.current_timestamp())).write.mode("errorifexists").parquet(path)
    return version


def release_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the trained network: register it, load it by name and stage, and compare its test metrics with the logged ones."""
    run = trained_run(spark, data_dir)
    registry = new_work_dir(spark, "registry")
    version = register_model(read_table(spark, data_dir, "model_versions"), run, registry)
    loaded = SeverityModel.load(spark, registered_path(spark.read.parquet(registry), MODEL_NAME))
    again = held_out_metrics(spark, loaded, run.split.where(F.col("split") == "test"))
    logged = spark.read.parquet(f"{run.out_dir}/metrics").where(F.col("run_id") == run.run_id)
    reloaded = spark.createDataFrame(list(again.items()), "metric string, reloaded double")
    return logged.join(reloaded, "metric").select("metric", F.lit(version).alias("version"), F.col("value").alias("logged"), "reloaded")


def input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the trained model relies on each incident field, measured on its test rows."""
    run = trained_run(spark, data_dir)
    return importance.input_importance(spark, SeverityModel.load(spark, run.model_path), run.split.where(F.col("split") == "test"))


def backtest(spark: SparkSession, rows: DataFrame, params: TrainParams = TrainParams(), at_once: int = 4) -> DataFrame:
    """Test a network per year on that year's reports, trained on all earlier years; ``at_once`` trainings share the cluster."""
    dated = rows.withColumn("year", F.year("reported_at")).checkpoint(eager=True)
    years = [tuple(r) for r in dated.groupBy("year").agg(F.count("*"), F.sum("label")).orderBy("year").collect()]

    def test(year: int) -> float | None:
        model, _ = fit_model(spark, dated.where(F.col("year") < year), params)
        scored = model.score(spark, dated.where(F.col("year") == year)).select(F.lit("year").alias(ev.RUN), "label", "score")
        return ev.roc_auc(ev.running_counts(ev.score_counts(scored))).first()["roc_auc"]

    with ThreadPoolExecutor(max_workers=at_once) as pool:
        quality = list(pool.map(test, [year for year, _, _ in years[1:]]))
    earlier = accumulate(n for _, n, _ in years)
    tested = [(year, before, n, positives, auc) for (year, n, positives), before, auc in zip(years[1:], earlier, quality)]
    return spark.createDataFrame(tested, "year int, train_rows bigint, test_rows bigint, positives bigint, roc_auc double")


def backtest_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the network year by year, on incidents reported after its training data."""
    ensure_utc(spark)
    return backtest(spark, labelled_rows(read_table(spark, data_dir, "incident_records")))


def load_model(spark: SparkSession, data_dir: str, path: str | None = None, name: str | None = None,
               stage: str = "Production") -> SeverityModel:
    """Load a saved model by its path, or by name and stage from the ``model_versions`` registry.

    A model that is missing or not named raises an error; none is trained in its place.
    """
    if path is None and name is None:
        raise ValueError("choose a saved severity model by path, or by name and stage")
    return SeverityModel.load(spark, path or registered_path(read_table(spark, data_dir, "model_versions"), name, stage))


def score_incidents(spark: SparkSession, model: SeverityModel, raw: DataFrame) -> DataFrame:
    """Probability of label 1 for every complete export row, repeats included."""
    rows = complete_incidents(canonical_incidents(raw)).withColumn("record_no", F.col("incident_id"))
    return model.score(spark, rows).select("record_no", "exported_at", "score")


def score_incident_table(spark: SparkSession, data_dir: str, **choice: str) -> DataFrame:
    """Score every complete historical incident with the saved model that ``choice`` names (see load_model)."""
    ensure_utc(spark)
    model = load_model(spark, data_dir, **choice)
    return score_incidents(spark, model, read_table(spark, data_dir, "incident_records"))


# Feature jobs in DuckDB: complete rows (k), vocabularies with indexes (v), block sizes (z).
_FEATURE_BASE = """
  WITH k AS (SELECT *,
      epoch(timezone('UTC', coalesce(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p'), try_strptime(date_rptd, '%Y-%m-%d'))))::DOUBLE AS x0,
      epoch(timezone('UTC', coalesce(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p'), try_strptime(date_occ, '%Y-%m-%d'))))::DOUBLE AS x1,
      vict_age::DOUBLE AS x2,
      TRY_CAST(substr(lpad(CAST(time_occ AS VARCHAR), 4, '0'), 1, 4) AS DOUBLE) AS x3,
      TRY_CAST(substr(lpad(CAST(time_occ AS VARCHAR), 4, '0'), 1, 2) AS DOUBLE) AS x4,
      lat AS x5, lon AS x6
    FROM incident_records
    WHERE coalesce(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p'), try_strptime(date_rptd, '%Y-%m-%d')) IS NOT NULL
      AND coalesce(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p'), try_strptime(date_occ, '%Y-%m-%d')) IS NOT NULL
      AND time_occ IS NOT NULL AND vict_age IS NOT NULL AND crm_cd_desc IS NOT NULL AND area_name IS NOT NULL
      AND vict_sex IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND part_1_2 IS NOT NULL
      AND NOT isnan(lat) AND NOT isnan(lon)),
  c AS (SELECT 'crm_cd_desc' AS column_name, crm_cd_desc AS category, count(*) AS rows FROM k GROUP BY 2
        UNION ALL SELECT 'area_name', area_name, count(*) FROM k GROUP BY 2
        UNION ALL SELECT 'vict_sex', vict_sex, count(*) FROM k GROUP BY 2),
  v AS (SELECT column_name, category,
               row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, category) - 1 AS idx FROM c),
  z AS (SELECT max(idx) FILTER (WHERE column_name = 'crm_cd_desc') AS zc,
               max(idx) FILTER (WHERE column_name = 'area_name') AS za,
               max(idx) FILTER (WHERE column_name = 'vict_sex') AS zs FROM v),
  b AS (SELECT k.*,
          list_transform(range(z.zc), lambda j: CASE WHEN j = vc.idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS crime_block,
          list_transform(range(z.za), lambda j: CASE WHEN j = va.idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS area_block,
          list_transform(range(z.zs), lambda j: CASE WHEN j = vs.idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS sex_block
        FROM k CROSS JOIN z
        JOIN v vc ON vc.column_name = 'crm_cd_desc' AND vc.category = k.crm_cd_desc
        JOIN v va ON va.column_name = 'area_name' AND va.category = k.area_name
        JOIN v vs ON vs.column_name = 'vict_sex' AND vs.category = k.vict_sex),
  m AS (SELECT min(x0) AS l0, max(x0) AS h0, min(x1) AS l1, max(x1) AS h1, min(x2) AS l2, max(x2) AS h2,
               min(x3) AS l3, max(x3) AS h3, min(x4) AS l4, max(x4) AS h4, min(x5) AS l5, max(x5) AS h5,
               min(x6) AS l6, max(x6) AS h6 FROM k)"""

ONE_HOT_ENCODE_SQL = _FEATURE_BASE + """
  SELECT record_no, exported_at, crime_block, area_block, sex_block FROM b"""

ASSEMBLE_FEATURES_SQL = _FEATURE_BASE + """
  SELECT record_no, exported_at, list_concat([x0, x1, x2, x3, x4, x5, x6], crime_block, area_block, sex_block) AS raw_features
  FROM b"""

MINMAX_SCALE_SQL = _FEATURE_BASE + """
  SELECT CAST(slot AS INTEGER) AS slot, lo AS min_value, hi AS max_value, lo = hi AS constant FROM (
    SELECT unnest([0, 1, 2, 3, 4, 5, 6]) AS slot, unnest([l0, l1, l2, l3, l4, l5, l6]) AS lo,
           unnest([h0, h1, h2, h3, h4, h5, h6]) AS hi FROM m
    UNION ALL
    SELECT 7 + r.range, 0.0::DOUBLE, 1.0::DOUBLE FROM z, range(z.zc + z.za + z.zs) r)"""

PREPARE_INCIDENT_FEATURES_SQL = _FEATURE_BASE + """
  SELECT record_no, list_concat([
      CASE WHEN l0 = h0 THEN 0.5 ELSE (x0 - l0) / (h0 - l0) END, CASE WHEN l1 = h1 THEN 0.5 ELSE (x1 - l1) / (h1 - l1) END,
      CASE WHEN l2 = h2 THEN 0.5 ELSE (x2 - l2) / (h2 - l2) END, CASE WHEN l3 = h3 THEN 0.5 ELSE (x3 - l3) / (h3 - l3) END,
      CASE WHEN l4 = h4 THEN 0.5 ELSE (x4 - l4) / (h4 - l4) END, CASE WHEN l5 = h5 THEN 0.5 ELSE (x5 - l5) / (h5 - l5) END,
      CASE WHEN l6 = h6 THEN 0.5 ELSE (x6 - l6) / (h6 - l6) END], crime_block, area_block, sex_block) AS features,
    part_1_2
  FROM b CROSS JOIN m"""
