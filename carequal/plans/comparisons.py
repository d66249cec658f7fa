"""Comparisons that are fair to clinics and patients: like with like, chance held apart from difference."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carequal.functions.expressions import norm_key, parse_int, rounded_rate
from carequal.operators.exclusions import problem_onset_dates
from carequal.operators.observations import account_day_scores, code_set_items, daily_phq_scores
from carequal.operators.population import facility_eligible, provider_clinic_attribution
from carequal.plans.audits import episode_outcomes_all_history
from carequal.plans.measure import MeasureRun
from carequal.plans.severity import remission_times, with_baseline
from carequal.session import work_dir
from carequal.sources.tables import ClinicalTables

FACTORS = ("baseline", "age", "repeat", "other_condition")


def _credited_clinics(t: ClinicalTables) -> DataFrame:
    """Each patient's ``clinic`` key and whether the measures may credit it."""
    credited = provider_clinic_attribution(t.patients.select("pid", "doctorId"), t.users, t.edi_facilities)
    return credited.select("pid", norm_key("clinic").alias("clinic"), facility_eligible(F.col("clinic")).alias("eligible"))


# ---- rates drawn towards the overall level ---------------------------------------------------

def _root(slope, low: float, high: float, steps: int = 200) -> float:
    """Where a falling ``slope`` crosses zero between ``low`` and ``high``."""
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return (low + high) / 2


def common_beta(remitted: np.ndarray, patients: np.ndarray) -> tuple[float, float]:
    """The likeliest beta distribution of the clinics' true rates, as its mean and 1 / (a + b).

    With the second value at 0, all clinics share one rate.  Each count's probability is a product
    of steps, the i-th patient in remission adding i / (a + b) to the mean and so on; steps are
    shared by all clinics that have so many patients.
    """
    def reached(counts: np.ndarray) -> np.ndarray:
        return np.cumsum(np.bincount(counts, minlength=1)[::-1])[::-1][1:].astype(float)

    steps = [reached(counts) for counts in (remitted, patients - remitted, patients)]
    yes, no, all_ = ((weights, np.arange(len(weights))) for weights in steps)
    if not len(yes[0]) or not len(no[0]):
        return float(len(yes[0]) > 0), 0.0

    def mean(spread: float) -> float:
        return _root(lambda p: (yes[0] / (p + yes[1] * spread)).sum() - (no[0] / (1 - p + no[1] * spread)).sum(), 0.0, 1.0, 60)

    def likelihood(spread: float) -> float:
        p = mean(spread)
        return (yes[0] * np.log(p + yes[1] * spread)).sum() + (no[0] * np.log(1 - p + no[1] * spread)).sum() - (
            all_[0] * np.log1p(all_[1] * spread)).sum()

    def slope(log_spread: float) -> float:
        spread = np.exp(log_spread)
        p = mean(spread)
        return (yes[0] * yes[1] / (p + yes[1] * spread)).sum() + (no[0] * no[1] / (1 - p + no[1] * spread)).sum() - (
            all_[0] * all_[1] / (1 + all_[1] * spread)).sum()

    grid = np.linspace(-25, 25, 101)
    found = np.array([likelihood(np.exp(x)) for x in grid])
    best, pooled = int(found.argmax()), likelihood(0.0)
    if found[best] <= pooled + 1e-9 * max(1.0, abs(pooled)):
        return mean(0.0), 0.0
    if best == len(grid) - 1:
        return mean(np.exp(grid[-1])), np.inf
    spread = np.exp(_root(slope, grid[max(best - 1, 0)], grid[best + 1], 60))
    return mean(spread), float(spread)


def stabilised_clinic_rates(run: MeasureRun) -> DataFrame:
    """Each clinic's remission rate beside one drawn towards the overall level, the more so the fewer its patients.

    The clinics' true rates count as draws from one beta distribution, fitted to all their counts
    (see ``common_beta``).  Only the counts of clinics, whose number is fixed, reach the driver.
    """
    work_dir(run.spark)
    counts = run.clinic_rates.select("clinic", "numerator", "denominator").checkpoint()
    rows = counts.groupBy("numerator", "denominator").agg(F.count("*").alias("clinics")).collect()
    raw = F.col("numerator") / F.col("denominator")
    stabilised = raw
    if rows:
        remitted, patients = (np.repeat([r[name] for r in rows], [r["clinics"] for r in rows]) for name in ("numerator", "denominator"))
        mean, spread = common_beta(remitted, patients)
        if np.isfinite(spread):
            stabilised = (F.col("numerator") * spread + mean) / (F.col("denominator") * spread + 1.0)
    return counts.select("*", raw.alias("raw_rate"), stabilised.cast("double").alias("stabilised_rate"))


# ---- like patients of other clinics ----------------------------------------------------------

def matched_clinic_comparison(t: ClinicalTables, months: int = 6) -> DataFrame:
    """Each clinic's remission rate beside that of the most similar patients of all other clinics.

    Two episodes are as far apart as their patients' ages in days, plus a year for each point of
    their starting scores.  Episodes are first counted by clinic, score and age, so the search runs
    over cells, whose number is bounded however many patients there are.  For each score, windows
    find the next younger and the next older cell of another clinic; no episodes are paired.
    """
    clinics = _credited_clinics(t).filter("eligible").drop("eligible").distinct()
    born = t.users.filter(F.col("ptDob").isNotNull()).select("uid", "ptDob").distinct()
    outcomes = episode_outcomes_all_history(t).withColumnRenamed("account_no", "account_key")
    episodes = with_baseline(outcomes, account_day_scores(t)).join(clinics, F.col("patient_id") == F.col("pid")).join(
        born, F.col("patient_id") == F.col("uid"))
    work_dir(t.spark)
    cells = episodes.groupBy("clinic", "baseline", F.datediff("index_date", "ptDob").alias("age")).agg(
        F.count("*").alias("n"), F.count_if(f"rem{months}").alias("remitted")).checkpoint()

    everyone = cells.groupBy("baseline", "age").agg(F.sum("n").alias("all_n"), F.sum("remitted").alias("all_remitted"))
    own = cells.select("clinic", "baseline", "age", "n", "remitted")
    others = (
        cells.select("clinic").distinct().crossJoin(everyone).join(own, ["clinic", "baseline", "age"], "left")
        .select("clinic", F.col("baseline").alias("score"), "age", F.lit(False).alias("asks"),
                F.struct("age", (F.col("all_n") - F.coalesce("n", F.lit(0))).alias("n"),
                         (F.col("all_remitted") - F.coalesce("remitted", F.lit(0))).alias("remitted")).alias("cell"))
        .filter("cell.n > 0")
    )
    asking = cells.select("clinic", "age").distinct().join(others.select("clinic", "score").distinct(), "clinic").select(
        "clinic", "score", "age", F.lit(True).alias("asks"))
    # Both windows run up to the current row: one that reaches ahead would read the rest again for each row.
    upwards, downwards = ((F.col("age"), F.col("asks")), (F.desc("age"), F.desc("asks")))
    younger, older = (
        F.last("cell", ignorenulls=True).over(
            Window.partitionBy("clinic", "score").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
        for order in (upwards, downwards))
    near = others.unionByName(asking, allowMissingColumns=True).select(
        "clinic", "score", "age", "asks", F.array_compact(F.array(younger, older)).alias("near")).filter("asks")
    reached = cells.select("clinic", "age", "baseline").join(near, ["clinic", "age"]).select(
        "clinic", "age", "baseline", "score", F.explode("near").alias("cell"))
    distance = 365 * F.abs(F.col("baseline") - F.col("score")) + F.abs(F.col("age") - F.col("cell.age"))
    matches = (
        reached.groupBy("clinic", "age", "baseline", distance.alias("distance"))
        .agg((F.sum("cell.remitted") / F.sum("cell.n")).alias("matched"))
        .groupBy("clinic", "age", "baseline").agg(F.min(F.struct("distance", "matched")).alias("match"))
    )
    total = F.sum("n")
    return cells.join(matches, ["clinic", "age", "baseline"], "left").groupBy("clinic").agg(
        total.alias("episodes"), (F.sum("remitted") / total).alias("remission_rate"),
        (F.sum(F.col("n") * F.col("match.matched")) / total).alias("matched_rate"),
        (F.sum(F.col("n") * F.col("match.distance")) / total).alias("mean_distance"))


# ---- what speeds up remission ----------------------------------------------------------------

def _cox_step(days: list, weights: np.ndarray, size: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Likelihood, slope and curvature of the partial likelihood from sums by day, latest day first."""
    s0, s1, s2 = 0.0, np.zeros(size), np.zeros((size, size))
    value, slope, curve = 0.0, np.zeros(size), np.zeros((size, size))
    upper = np.triu_indices(size)
    for day in days:
        s0 += day["s0"]
        s1 += np.array(day["s1"])
        square = np.zeros((size, size))
        square[upper] = day["s2"]
        s2 += square + np.triu(square, 1).T
        mean = s1 / s0
        value += weights @ np.array(day["x"]) - day["remissions"] * np.log(s0)
        slope += np.array(day["x"]) - day["remissions"] * mean
        curve += day["remissions"] * (s2 / s0 - np.outer(mean, mean))
    return value, slope, curve


def proportional_hazards(pairs: DataFrame, factors: list[str], rounds: int = 40) -> tuple[np.ndarray, np.ndarray] | None:
    """Weights of ``factors`` and their standard errors, or None without a single finite maximum.

    ``pairs`` has ``time``, ``remitted`` and the factors.  Each Newton step sums the pairs by day on
    the cluster; the sums over everyone still followed on a day then add up from the latest day
    back, so only one row per day of follow-up reaches the driver.
    """
    size, weights, last = len(factors), np.zeros(len(factors)), -np.inf
    step = np.zeros(size)
    for _ in range(rounds):
        risk = F.exp(sum((F.col(f) * float(w) for f, w in zip(factors, weights)), F.lit(0.0)))
        products = [F.sum(risk * F.col(factors[i]) * F.col(factors[j])) for i, j in zip(*np.triu_indices(size))]
        days = pairs.groupBy("time").agg(
            F.sum(risk).alias("s0"), F.array(*[F.sum(risk * F.col(f)) for f in factors]).alias("s1"), F.array(*products).alias("s2"),
            F.array(*[F.sum(F.when(F.col("remitted"), F.col(f)).otherwise(0.0)) for f in factors]).alias("x"),
            F.count_if("remitted").alias("remissions")).collect()
        value, slope, curve = _cox_step(sorted(days, key=lambda day: -day["time"]), weights, size)
        if not np.isfinite(value) or np.linalg.cond(curve) > 1e12 or np.abs(weights).max() > 30:
            return None
        if value < last - 1e-9 * abs(last):
            step /= 2
            weights = weights - step
            continue
        last, step = value, np.linalg.solve(curve, slope)
        if np.abs(step).max() < 1e-10:
            return weights, np.sqrt(np.diag(np.linalg.inv(curve)))
        weights = weights + step
    return None


def remission_factors(t: ClinicalTables) -> DataFrame:
    """How starting severity, age, a repeated episode and other psychiatric conditions change the pace of remission.

    Hazard ratios of a proportional-hazards model, each with the other factors held equal, and their
    95% range.  A factor that is the same for everyone has none, nor has any if no finite fit exists.
    """
    born = t.users.filter(F.col("ptDob").isNotNull()).select("uid", "ptDob").distinct()
    codes = code_set_items(t.itemdetail, "bipolar", "personality").select("itemID").distinct()
    problems = problem_onset_dates(t.problemlist.filter("deleteFlag = 0"), t.enc)
    onset = problems.join(codes, problems["asmtId"] == codes["itemID"], "left_semi").groupBy("patientId").agg(
        F.min("onset_date").alias("onset"))
    times = remission_times(t)
    work_dir(t.spark)
    pairs = (
        times.join(born, F.col("patient_id") == F.col("uid")).join(onset, F.col("patient_id") == onset["patientId"], "left")
        .select(F.coalesce("remitted_on", "last_scored").alias("time"), F.col("remitted_on").isNotNull().alias("remitted"),
                F.col("baseline").cast("double").alias("baseline"),
                (F.datediff("index_date", "ptDob") / 365.25).alias("age"),
                (F.col("episode_no") > 1).cast("double").alias("repeat"),
                F.coalesce((F.col("onset") <= F.col("index_date")).cast("double"), F.lit(0.0)).alias("other_condition"))
        .checkpoint()
    )
    spans = pairs.agg(*[(F.max(f) - F.min(f)).alias(f) for f in FACTORS], *[F.avg(f).alias(f"{f}_mean") for f in FACTORS]).first()
    varied = [f for f in FACTORS if spans[f]]
    centred = pairs.select("time", "remitted", *[(F.col(f) - spans[f"{f}_mean"]).alias(f) for f in varied])
    fitted = proportional_hazards(centred, varied) if varied else None
    found = dict(zip(varied, zip(*fitted))) if fitted else {}
    rows = []
    for factor in FACTORS:
        weight, error = found.get(factor, (None, None))
        rows.append((factor, *(None if weight is None else float(np.exp(weight + k * error)) for k in (0, -1.96, 1.96))))
    return t.spark.createDataFrame(rows, "factor string, hazard_ratio double, low double, high double")


# ---- whether remissions last -----------------------------------------------------------------

def relapse_after_remission(t: ClinicalTables, followed_months: int = 12, elevated_above: int = 9) -> DataFrame:
    """How many remissions are followed by an elevated score within a year, per clinic and overall (``ALL``)."""
    remitted = remission_times(t).filter("remitted_on is not null").select(
        "patient_id", "index_date", F.expr("date_add(index_date, remitted_on)").alias("remitted"))
    days = daily_phq_scores(t).filter("has_nonblank").select(
        F.col("patient_id").alias("_scored"), "visit_date", parse_int("min_prefix").alias("score"))
    later = (remitted["patient_id"] == days["_scored"]) & (days["visit_date"] > remitted["remitted"]) & (
        days["visit_date"] <= F.add_months(remitted["remitted"], followed_months))
    pairs = remitted.join(days, later, "left").groupBy(F.col("patient_id").alias("remitted_patient"), "index_date").agg(
        F.count("visit_date").alias("days"), F.count_if(F.col("score") > elevated_above).alias("high"))
    clinics = _credited_clinics(t).select("pid", "clinic").distinct()
    return pairs.join(clinics, F.col("remitted_patient") == F.col("pid")).select(
        F.explode(F.array("clinic", F.lit("ALL"))).alias("clinic"), "days", "high",
    ).groupBy("clinic").agg(
        F.count("*").alias("remissions"), F.count_if(F.col("days") > 0).alias("rescored"),
        F.count_if(F.col("high") > 0).alias("relapsed"),
    ).withColumn("relapse_rate", rounded_rate("relapsed", "rescored"))
