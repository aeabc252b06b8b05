"""Quality of a labelling and agreement between two labellings.

Points are ``(id, label, x array<double>)``.  Centres, within-cluster scatter
and inertia come from per-partition partial sums (two passes over the points,
k x d numbers back).  Silhouettes are in :mod:`.silhouette`.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.vectors import collect_partials, matrix
from .silhouette import mean_silhouettes, sampled_silhouette

# --------------------------------------------------------------- centres


def _label_sums(points: DataFrame, dim: int) -> dict[int, tuple[float, np.ndarray]]:
    def fn(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
        x = matrix(pdf["x"], dim)
        out = {}
        for lab, idx in pdf.groupby("label").indices.items():
            out[str(int(lab))] = np.concatenate([[len(idx)], x[idx].sum(axis=0)])
        return out
    sums = collect_partials(points, fn)
    return {int(k): (v[0], v[1:]) for k, v in sums.items()}


def point_dim(points: DataFrame) -> int:
    row = points.select(F.size("x").alias("d")).first()
    return int(row["d"]) if row else 0


class ClusterSummary:
    """Sizes, centres and scatter of a labelling (all k-sized)."""

    def __init__(self, points: DataFrame, centres: dict[int, np.ndarray] | None = None):
        self.dim = point_dim(points)
        sums = _label_sums(points, self.dim)
        self.labels = sorted(sums)
        self.sizes = np.array([sums[k][0] for k in self.labels])
        self.means = np.array([sums[k][1] / sums[k][0] for k in self.labels]).reshape(len(self.labels), self.dim)
        self.n = float(self.sizes.sum())
        self.centres = self.means if centres is None else np.array([centres[k] for k in self.labels])
        lookup = {lab: i for i, lab in enumerate(self.labels)}
        cents = self.centres

        def fn(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
            x = matrix(pdf["x"], cents.shape[1])
            idx = np.array([lookup[int(v)] for v in pdf["label"].values])
            diff = x - cents[idx]
            sq = np.einsum("nd,nd->n", diff, diff)
            dist = np.sqrt(sq)
            out = {}
            for lab, rows in pdf.groupby("label").indices.items():
                out[str(int(lab))] = np.array([sq[rows].sum(), dist[rows].sum()])
            return out
        disp = collect_partials(points, fn)
        self.within_sq = np.array([disp[str(k)][0] for k in self.labels])
        self.within_dist = np.array([disp[str(k)][1] for k in self.labels])

    @classmethod
    def from_parts(cls, labels, sizes, sums, within_sq, within_dist) -> "ClusterSummary":
        """A summary from already reduced per-label sums."""
        obj = cls.__new__(cls)
        obj.labels = list(labels)
        obj.sizes = np.asarray(sizes, dtype=np.float64)
        obj.means = np.asarray(sums, dtype=np.float64) / obj.sizes[:, None]
        obj.dim = obj.means.shape[1]
        obj.n = float(obj.sizes.sum())
        obj.centres = obj.means
        obj.within_sq = np.asarray(within_sq, dtype=np.float64)
        obj.within_dist = np.asarray(within_dist, dtype=np.float64)
        return obj

    @property
    def k(self) -> int:
        return len(self.labels)

    def degenerate(self) -> bool:
        return self.k < 2 or self.k >= self.n

    def inertia(self) -> float:
        return float(self.within_sq.sum())

    def davies_bouldin(self) -> float | None:
        if self.degenerate():
            return None
        s = self.within_dist / self.sizes
        worst = []
        for c in range(self.k):
            best = 0.0
            for d in range(self.k):
                if d == c:
                    continue
                sep = float(np.sqrt(((self.means[c] - self.means[d]) ** 2).sum()))
                r = 0.0 if sep == 0 else (s[c] + s[d]) / sep
                best = max(best, r)
            worst.append(best)
        return float(np.mean(worst))

    def calinski_harabasz(self) -> float | None:
        if self.degenerate():
            return None
        mu = (self.means * self.sizes[:, None]).sum(axis=0) / self.n
        b = float((self.sizes * ((self.means - mu) ** 2).sum(axis=1)).sum())
        w = float(self.within_sq.sum())
        if w == 0:
            return 1.0
        return b * (self.n - self.k) / (w * (self.k - 1))

    def balance(self) -> float | None:
        return size_balance(self.sizes)


def size_balance(sizes) -> float | None:
    """Population sd of non-empty sizes over their mean (0 = perfectly even)."""
    s = np.asarray([v for v in sizes if v > 0], dtype=np.float64)
    if len(s) == 0:
        return None
    return float(s.std() / s.mean())


# --------------------------------------------------------------- silhouette


def sample_ids(points: DataFrame, m: int, seed: int) -> DataFrame:
    """Up to ``m`` ids chosen uniformly without replacement, repeatably (md5 order)."""
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")))
    return points.select("id").withColumn("k", key).orderBy("k", "id").limit(m).select("id")


def mean_silhouette(points: DataFrame, summary: ClusterSummary | None = None,
                    sample: int | None = None, seed: int = 42) -> tuple[float | None, int]:
    """Mean silhouette (exact, or over a sample of ``sample`` points) and the
    number of points scored; None when k < 2 or k = n."""
    summary = summary or ClusterSummary(points)
    if summary.degenerate():
        return None, int(min(sample or summary.n, summary.n))
    sizes = dict(zip(map(int, summary.labels), map(int, summary.sizes)))
    dim = len(summary.centres[0])
    if sample is None or sample >= summary.n:
        labelled = points.select("id", F.array("label").alias("labels"), "x")
        return mean_silhouettes(labelled, [sizes], dim)[0], int(summary.n)
    chosen = points.join(sample_ids(points, sample, seed), "id", "left_semi").select("label", "x").toPandas()
    return sampled_silhouette(points, chosen, sizes, dim), len(chosen)


# --------------------------------------------------------------- one-row frames

EVALUATION_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("n_clusters", T.IntegerType()),
    T.StructField("silhouette", T.DoubleType()),
    T.StructField("davies_bouldin", T.DoubleType()),
    T.StructField("calinski_harabasz", T.DoubleType()),
    T.StructField("sizes", T.MapType(T.IntegerType(), T.LongType())),
    T.StructField("min_size", T.LongType()),
    T.StructField("max_size", T.LongType()),
    T.StructField("balance", T.DoubleType()),
])


def evaluation_row(points: DataFrame, model: str) -> dict:
    """Metrics of a labelling as a plain dict (the columns of EVALUATION_SCHEMA)."""
    summary = ClusterSummary(points)
    sil, _ = mean_silhouette(points, summary)
    sizes = {int(k): int(v) for k, v in zip(summary.labels, summary.sizes)}
    return {
        "model": model, "n_clusters": summary.k, "silhouette": sil,
        "davies_bouldin": summary.davies_bouldin(), "calinski_harabasz": summary.calinski_harabasz(),
        "sizes": sizes, "min_size": min(sizes.values()) if sizes else None,
        "max_size": max(sizes.values()) if sizes else None, "balance": summary.balance(),
    }


def evaluate_clustering(points: DataFrame, model: str = "K-Means Clustering") -> DataFrame:
    spark = points.sparkSession
    row = evaluation_row(points, model)
    return spark.createDataFrame([tuple(row[f.name] for f in EVALUATION_SCHEMA.fields)], EVALUATION_SCHEMA)


def scalar_frame(spark: SparkSession, values: dict, types: dict[str, str]) -> DataFrame:
    schema = ", ".join(f"{k} {types[k]}" for k in values)
    return spark.createDataFrame([tuple(values.values())], schema)


# --------------------------------------------------------------- agreement


def contingency(pairs: DataFrame, a: str, b: str) -> np.ndarray:
    """Counts of (a, b) label pairs as a dense matrix (labels x labels)."""
    rows = pairs.groupBy(a, b).agg(F.count(F.lit(1)).alias("n")).collect()
    if not rows:
        return np.zeros((0, 0))
    ra = sorted({r[a] for r in rows})
    rb = sorted({r[b] for r in rows})
    m = np.zeros((len(ra), len(rb)))
    ia, ib = {v: i for i, v in enumerate(ra)}, {v: i for i, v in enumerate(rb)}
    for r in rows:
        m[ia[r[a]], ib[r[b]]] = r["n"]
    return m


def adjusted_rand_from(table: np.ndarray) -> float | None:
    n = table.sum()
    if n == 0:
        return None
    comb = lambda x: x * (x - 1) / 2.0
    i = comb(table).sum()
    a = comb(table.sum(axis=1)).sum()
    b = comb(table.sum(axis=0)).sum()
    e = a * b / comb(n) if n > 1 else 0.0
    denom = (a + b) / 2.0 - e
    if denom == 0:
        return 1.0
    return float((i - e) / denom)


def normalized_mutual_info_from(table: np.ndarray) -> float | None:
    n = table.sum()
    if n == 0:
        return None
    rows_nz = (table.sum(axis=1) > 0).sum()
    cols_nz = (table.sum(axis=0) > 0).sum()
    if rows_nz == 1 and cols_nz == 1:
        return 1.0
    p = table / n
    pa, pb = p.sum(axis=1), p.sum(axis=0)
    nz = p > 0
    mi = float((p[nz] * np.log(p[nz] / np.outer(pa, pb)[nz])).sum())
    h1 = float(-(pa[pa > 0] * np.log(pa[pa > 0])).sum())
    h2 = float(-(pb[pb > 0] * np.log(pb[pb > 0])).sum())
    if rows_nz == 1 or cols_nz == 1:
        return 0.0
    mean_h = (h1 + h2) / 2.0
    return float(mi / mean_h) if mean_h > 0 else 1.0


def user_assignments(retained: DataFrame, labels: DataFrame) -> DataFrame:
    """Retained listeners' saved k-means and co-cluster labels side by side."""
    return (labels.select("user_id", "kmeans_cluster", "bicluster")
                  .join(retained.select("user_id").distinct(), "user_id", "left_semi"))


def migration_crosstab(assignments: DataFrame) -> DataFrame:
    """Zero-filled contingency of k-means against co-cluster labels with 'All'
    margins, in long form: a ``cube`` for the counts, and the present labels
    of both sides (bounded by the label counts) for the zero cells."""
    cube = (assignments.cube("kmeans_cluster", "bicluster")
                       .agg(F.count(F.lit(1)).alias("count"),
                            F.grouping("kmeans_cluster").alias("ga"), F.grouping("bicluster").alias("gb")))
    as_label = lambda c, g: F.when(F.col(g) == 1, F.lit("All")).otherwise(F.col(c).cast("string"))
    counts = cube.select(as_label("kmeans_cluster", "ga").alias("row_label"),
                         as_label("bicluster", "gb").alias("col_label"), "count")
    present = assignments.agg(F.collect_set("kmeans_cluster").alias("r"), F.collect_set("bicluster").alias("c")).first()
    row_labels = [str(v) for v in sorted(present["r"] or [])] + ["All"]
    col_labels = [str(v) for v in sorted(present["c"] or [])] + ["All"]
    grid = assignments.sparkSession.createDataFrame(
        [(r, c) for r in row_labels for c in col_labels], "row_label string, col_label string")
    return (F.broadcast(grid).join(counts, ["row_label", "col_label"], "left")
                .select("row_label", "col_label", F.coalesce("count", F.lit(0).cast("long")).alias("count")))


def evaluate_many(points: DataFrame, n_labellings: int) -> list[dict]:
    """Inertia, silhouette, Davies-Bouldin and Calinski-Harabasz of several
    labellings of the same points at once.

    ``points``: ``(id, labels array<int>, x)``, one label per labelling.  Two
    partial-sum passes and one of distances serve all labellings.
    """
    dim = point_dim(points)

    def sums_fn(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
        x = matrix(pdf["x"], dim)
        labs = np.vstack(pdf["labels"].values)
        out = {}
        for j in range(n_labellings):
            for lab in np.unique(labs[:, j]):
                rows = labs[:, j] == lab
                out[f"{j}|{int(lab)}"] = np.concatenate([[rows.sum()], x[rows].sum(axis=0)])
        return out
    sums = collect_partials(points, sums_fn)
    means = {key: v[1:] / v[0] for key, v in sums.items()}

    def disp_fn(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
        x = matrix(pdf["x"], dim)
        labs = np.vstack(pdf["labels"].values)
        out = {}
        for j in range(n_labellings):
            for lab in np.unique(labs[:, j]):
                rows = labs[:, j] == lab
                diff = x[rows] - means[f"{j}|{int(lab)}"]
                sq = np.einsum("nd,nd->n", diff, diff)
                out[f"{j}|{int(lab)}"] = np.array([sq.sum(), np.sqrt(sq).sum()])
        return out
    disp = collect_partials(points, disp_fn)

    summaries = []
    for j in range(n_labellings):
        keys = sorted((int(k.split("|")[1]) for k in sums if k.startswith(f"{j}|")))
        summaries.append(ClusterSummary.from_parts(
            keys, [sums[f"{j}|{k}"][0] for k in keys], [sums[f"{j}|{k}"][1:] for k in keys],
            [disp[f"{j}|{k}"][0] for k in keys], [disp[f"{j}|{k}"][1] for k in keys]))

    silhouettes: dict[int, float | None] = {j: None for j in range(n_labellings)}
    live = [j for j, sm in enumerate(summaries) if not sm.degenerate()]
    if live:
        chosen = points.select("id", F.array(*(F.col("labels")[j] for j in live)).alias("labels"), "x")
        sizes = [dict(zip(map(int, summaries[j].labels), map(int, summaries[j].sizes))) for j in live]
        silhouettes.update(zip(live, mean_silhouettes(chosen, sizes, dim)))
    return [{"inertia": sm.inertia(), "silhouette": silhouettes[j], "davies_bouldin": sm.davies_bouldin(),
             "calinski_harabasz": sm.calinski_harabasz()} for j, sm in enumerate(summaries)]


def best_k(sweep: DataFrame) -> DataFrame:
    """The k with the highest silhouette (smallest k on a tie); nulls if none."""
    scored = sweep.where(F.col("silhouette").isNotNull())
    return scored.agg(F.max_by("k", F.struct("silhouette", (-F.col("k")).alias("neg_k"))).cast("int").alias("best_k"),
                      F.max("silhouette").alias("silhouette"))


def _fixed(v, digits: int, suffix: str = "", scale: float = 1.0) -> str:
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return "-"
    return f"{v * scale:.{digits}f}{suffix}"


def comparison_table(spark: SparkSession, km: dict, bc: dict) -> DataFrame:
    """Two printable rows comparing the k-means and co-clustering models."""
    rows = [
        ("K-Means Clustering", _fixed(km["silhouette"], 4), _fixed(km["davies_bouldin"], 4),
         _fixed(km["calinski_harabasz"], 1), "-" if km["n_clusters"] is None else str(int(km["n_clusters"])),
         _fixed(km["balance"], 4), "-", "-", "-", "-"),
        ("Bi-Clustering", "-", "-", "-", "-", "-", _fixed(bc["mean_density"], 4),
         "-" if bc["n_biclusters"] is None else str(int(bc["n_biclusters"])),
         _fixed(bc["user_coverage"], 2, "%", 100.0), _fixed(bc["artist_coverage"], 2, "%", 100.0)),
    ]
    cols = ["model", "silhouette", "davies_bouldin", "calinski_harabasz", "n_clusters", "cluster_balance",
            "avg_density", "n_biclusters", "user_coverage", "artist_coverage"]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


KMEANS_SUMMARY = ["n_clusters", "silhouette", "davies_bouldin", "calinski_harabasz", "min_size", "max_size",
                  "balance"]
COCLUSTER_SUMMARY = ["n_biclusters", "mean_density", "mean_size", "user_coverage", "artist_coverage",
                     "user_balance"]


def summary_rows(spark: SparkSession, km: dict, bc: dict, agreement: dict) -> DataFrame:
    """Every scalar metric as (model, metric, value)."""
    num = lambda v: None if v is None else float(v)
    rows = [("K-Means Clustering", m, num(km[m])) for m in KMEANS_SUMMARY]
    rows += [("Bi-Clustering", m, num(bc[m])) for m in COCLUSTER_SUMMARY]
    rows += [("comparison", m, num(agreement[m])) for m in ("adjusted_rand", "normalized_mutual_info")]
    return spark.createDataFrame(rows, "model string, metric string, value double")


# --------------------------------------------------------------- DuckDB cross-check SQL

def _scaled_sql() -> str:
    from .features import FEATURES_CTE, MODEL_FEATURES
    fs = MODEL_FEATURES
    st = ", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in fs)
    sc = ", ".join(f"CASE WHEN s_{f} = 0 THEN 0.0 ELSE ({f} - m_{f}) / s_{f} END AS {f}" for f in fs)
    nn = " AND ".join(f"{f} IS NOT NULL" for f in fs)
    return FEATURES_CTE + f""", st AS (SELECT {st} FROM feat),
pts AS (SELECT user_id, {sc} FROM feat, st WHERE {nn}),
lp AS (SELECT p.*, a.kmeans_cluster AS label FROM pts p JOIN saved_assignments a USING (user_id)),
cent AS (SELECT label, count(*) AS n, {", ".join(f"avg({f}) AS c_{f}" for f in fs)} FROM lp GROUP BY label),
dist AS (SELECT lp.user_id, lp.label, {" + ".join(f"(lp.{f} - cent.c_{f}) ^ 2" for f in fs)} AS d2,
         sqrt({" + ".join(f"(lp.{f} - cent.c_{f}) ^ 2" for f in fs)}) AS d FROM lp JOIN cent USING (label)),
kn AS (SELECT (SELECT count(*) FROM cent) AS k, (SELECT count(*) FROM lp) AS n)
"""


def _pair_dist(a: str, b: str, prefix_a: str = "", prefix_b: str = "") -> str:
    from .features import MODEL_FEATURES
    return "sqrt(" + " + ".join(f"({a}.{prefix_a}{f} - {b}.{prefix_b}{f}) ^ 2" for f in MODEL_FEATURES) + ")"


SCALED_POINTS_SQL = _scaled_sql()

INERTIA_SQL = SCALED_POINTS_SQL + "SELECT sum(d2) AS inertia FROM dist"

DAVIES_BOULDIN_SQL = SCALED_POINTS_SQL + f""", sc AS (SELECT label, avg(d) AS s FROM dist GROUP BY label),
pairs AS (
  SELECT a.label AS c, CASE WHEN {_pair_dist('a', 'b', 'c_', 'c_')} = 0 THEN 0.0
                            ELSE (sa.s + sb.s) / {_pair_dist('a', 'b', 'c_', 'c_')} END AS r
  FROM cent a JOIN cent b ON a.label <> b.label JOIN sc sa ON sa.label = a.label JOIN sc sb ON sb.label = b.label
), worst AS (SELECT c, max(r) AS w FROM pairs GROUP BY c)
SELECT CASE WHEN k < 2 OR k >= n THEN NULL ELSE (SELECT avg(w) FROM worst) END AS davies_bouldin FROM kn
"""


def _ch_sql() -> str:
    from .features import MODEL_FEATURES as fs
    g = ", ".join(f"avg({f}) AS g_{f}" for f in fs)
    between = " + ".join(f"(c_{f} - g_{f}) ^ 2" for f in fs)
    return SCALED_POINTS_SQL + f""", mu AS (SELECT {g} FROM lp),
bw AS (SELECT (SELECT sum(n * ({between})) FROM cent, mu) AS b, (SELECT sum(d2) FROM dist) AS w)
SELECT CASE WHEN k < 2 OR k >= n THEN NULL WHEN w = 0 THEN 1.0 ELSE b * (n - k) / (w * (k - 1)) END
       AS calinski_harabasz FROM kn, bw
"""


CALINSKI_HARABASZ_SQL = _ch_sql()

SILHOUETTE_SQL = SCALED_POINTS_SQL + f""", pr AS (
  SELECT a.user_id, a.label, b.label AS other, {_pair_dist('a', 'b')} AS d
  FROM lp a JOIN lp b ON a.user_id <> b.user_id
), agg AS (SELECT user_id, label, other, avg(d) AS md FROM pr GROUP BY user_id, label, other),
per AS (SELECT user_id, max(CASE WHEN other = label THEN md END) AS a,
               min(CASE WHEN other <> label THEN md END) AS b FROM agg GROUP BY user_id),
sv AS (SELECT CASE WHEN a IS NULL THEN 0.0 WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s
       FROM per)
SELECT CASE WHEN k < 2 OR k >= n THEN NULL ELSE (SELECT avg(s) FROM sv) END AS silhouette FROM kn
"""

SILHOUETTE_SAMPLED_SQL = SILHOUETTE_SQL.replace(
    "END AS silhouette FROM kn", "END AS silhouette, least(n, 10000)::BIGINT AS sample_size FROM kn")

KMEANS_PREDICT_SQL = SCALED_POINTS_SQL + f""", dd AS (
  SELECT p.user_id, c.label, {_pair_dist('p', 'c', '', 'c_')} AS d FROM pts p, cent c
)
SELECT user_id, label::INTEGER AS cluster, d AS distance FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY d, label) AS r FROM dd
) WHERE r = 1
"""


def _assignments_sql() -> str:
    from .features import FEATURES_CTE
    return FEATURES_CTE + """, asg AS (
  SELECT user_id, kmeans_cluster, bicluster FROM saved_assignments WHERE user_id IN (SELECT user_id FROM clean)
), ct AS (SELECT kmeans_cluster AS x, bicluster AS y, count(*)::DOUBLE AS n FROM asg GROUP BY x, y),
rs AS (SELECT x, sum(n) AS n FROM ct GROUP BY x), cs AS (SELECT y, sum(n) AS n FROM ct GROUP BY y),
tot AS (SELECT sum(n) AS n FROM ct)
"""


ASSIGNMENTS_CTE = _assignments_sql()

USER_ASSIGNMENTS_SQL = ASSIGNMENTS_CTE + "SELECT user_id, kmeans_cluster, bicluster FROM asg"

ADJUSTED_RAND_SQL = ASSIGNMENTS_CTE + """, v AS (
  SELECT (SELECT sum(n * (n - 1) / 2) FROM ct) AS i, (SELECT sum(n * (n - 1) / 2) FROM rs) AS a,
         (SELECT sum(n * (n - 1) / 2) FROM cs) AS b, (SELECT n * (n - 1) / 2 FROM tot) AS c
)
SELECT CASE WHEN (a + b) / 2 - a * b / c = 0 THEN 1.0 ELSE (i - a * b / c) / ((a + b) / 2 - a * b / c) END
       AS adjusted_rand FROM v
"""

NORMALIZED_MUTUAL_INFO_SQL = ASSIGNMENTS_CTE + """, v AS (
  SELECT (SELECT sum(ct.n / tot.n * ln((ct.n / tot.n) / ((rs.n / tot.n) * (cs.n / tot.n))))
          FROM ct JOIN rs USING (x) JOIN cs USING (y), tot) AS mi,
         (SELECT -sum(rs.n / tot.n * ln(rs.n / tot.n)) FROM rs, tot) AS h1,
         (SELECT -sum(cs.n / tot.n * ln(cs.n / tot.n)) FROM cs, tot) AS h2,
         (SELECT count(*) FROM rs) AS kr, (SELECT count(*) FROM cs) AS kc
)
SELECT CASE WHEN kr = 1 AND kc = 1 THEN 1.0 WHEN kr = 1 OR kc = 1 THEN 0.0 ELSE mi / ((h1 + h2) / 2) END
       AS normalized_mutual_info FROM v
"""

MIGRATION_CROSSTAB_SQL = ASSIGNMENTS_CTE + """, rl AS (
  SELECT DISTINCT CAST(kmeans_cluster AS VARCHAR) AS r FROM asg UNION ALL SELECT 'All'
), cl AS (SELECT DISTINCT CAST(bicluster AS VARCHAR) AS c FROM asg UNION ALL SELECT 'All'),
cnt AS (
  SELECT CASE WHEN grouping(kmeans_cluster) = 1 THEN 'All' ELSE CAST(kmeans_cluster AS VARCHAR) END AS r,
         CASE WHEN grouping(bicluster) = 1 THEN 'All' ELSE CAST(bicluster AS VARCHAR) END AS c, count(*) AS n
  FROM asg GROUP BY CUBE (kmeans_cluster, bicluster)
)
SELECT rl.r AS row_label, cl.c AS col_label, coalesce(cnt.n, 0)::BIGINT AS count
FROM rl CROSS JOIN cl LEFT JOIN cnt ON cnt.r = rl.r AND cnt.c = cl.c
"""
