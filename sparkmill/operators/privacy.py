"""Patient and customer records: de-identification, merges and disclosure checks.

De-identification is a projection (no shuffle).  Keys are checked before
any plan is built and never appear in plans or logs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.functions.crypto import encrypt_text, secret
from sparkmill.functions.parse import NUMBER
from sparkmill.functions.text import strip_blanks
from sparkmill.operators.history import history
from sparkmill.operators.skew import join_spread
from sparkmill.sources.records import PATIENT_FIELDS, parse_patient_csv, patient_lines

# 1-based positions of the identifying fields of a patient record:
# name, date of birth, phone, e-mail, social security number and disease.
PROTECTED_POSITIONS = (2, 3, 4, 5, 6, 8)
PATIENT_ARITY = 9
# Text written in place of a redacted field.
REDACTION_TOKEN = "null"
# Smallest group size that is not reported as re-identifiable.
K_ANONYMITY = 5


def _positional(lines: DataFrame, arity: int = PATIENT_ARITY) -> DataFrame:
    """Patient lines split on every comma; only lines with ``arity`` fields."""
    return (patient_lines(lines).withColumn("_f", F.split(F.col("value"), ",", -1))
            .filter(F.size("_f") == arity))


def rejected_arity(lines: DataFrame, arity: int = PATIENT_ARITY) -> DataFrame:
    """Patient lines (headers skipped) without exactly ``arity`` fields."""
    return (patient_lines(lines).filter(F.size(F.split(F.col("value"), ",", -1)) != arity)
            .select("src_file", "byte_pos", "value", F.lit("field_count").alias("reason")))


def _rewrite(lines: DataFrame, positions: Sequence[int], replace) -> DataFrame:
    df = _positional(lines)
    fields = [replace(F.get(F.col("_f"), i - 1)) if i in positions else F.get(F.col("_f"), i - 1)
              for i in range(1, PATIENT_ARITY + 1)]
    return df.select("src_file", "byte_pos", F.concat_ws(",", *fields).alias("value"))


def deidentify(lines: DataFrame, key: bytes | str, positions: Sequence[int] = PROTECTED_POSITIONS,
               mode: str = "ECB") -> DataFrame:
    """``src_file, byte_pos, value`` with the chosen fields AES-encrypted.

    ``ECB`` (default) is deterministic, so equal values stay joinable; ``GCM``
    uses a random nonce per value.  Empty fields are encrypted too.
    """
    hidden = secret(lines.sparkSession, key)
    return _rewrite(lines, positions, lambda c: encrypt_text(c, hidden, mode))


def redact(lines: DataFrame, positions: Sequence[int] = PROTECTED_POSITIONS,
           token: str = REDACTION_TOKEN) -> DataFrame:
    """``src_file, byte_pos, value`` with the chosen fields replaced by ``token``."""
    return _rewrite(lines, positions, lambda c: F.lit(token))


def encrypt_customer_columns(customers: DataFrame, key: bytes | str,
                             columns: Sequence[str] = ("c_name", "c_mktsegment")) -> DataFrame:
    """Customers with the named columns AES-ECB encrypted; NULL stays NULL."""
    hidden = secret(customers.sparkSession, key)
    return customers.withColumns({c: encrypt_text(F.col(c), hidden) for c in columns}).select(
        "c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment")


def patient_records(lines: DataFrame) -> DataFrame:
    """Typed patient records with their ``src_file`` and ``byte_pos``."""
    return parse_patient_csv(lines).accepted


def merge_patient_exports(records: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Current patient table: the latest record of each ``patient_id``.

    Later wins by ``src_file`` then ``byte_pos``.  ``current`` (a previous
    result with ``src_file``, ``byte_pos`` and ``n_versions``) merges like any
    export, so re-applying exports changes nothing only if they are new rows;
    the choice is a ``max_by`` aggregation with map-side reduction.
    """
    fields = PATIENT_FIELDS[1:]
    rows = records.select("patient_id", *fields, "src_file", "byte_pos", F.lit(1).cast("bigint").alias("n"))
    if current is not None:
        rows = rows.unionByName(current.select("patient_id", *fields, "src_file", "byte_pos",
                                               F.col("n_versions").alias("n")))
    best = rows.groupBy("patient_id").agg(
        F.max_by(F.struct(*fields, "src_file", "byte_pos"), F.struct("src_file", "byte_pos")).alias("w"),
        F.sum("n").cast("bigint").alias("n_versions"))
    return best.select("patient_id", *[F.col(f"w.{c}").alias(c) for c in fields],
                       "w.src_file", "w.byte_pos", "n_versions")


def patient_history(records: DataFrame) -> DataFrame:
    """Every version of each patient's record, with the lines that began and ended it; as sensitive as the exports."""
    return history(records, "patient_id", PATIENT_FIELDS[1:])


def current_patients(lines: DataFrame) -> DataFrame:
    """The merged patient table without lineage columns."""
    merged = merge_patient_exports(parse_patient_csv(lines).accepted)
    return merged.select("patient_id", *PATIENT_FIELDS[1:], "n_versions")


def _disease(c: str = "disease"):
    return F.lower(strip_blanks(F.col(c)))


def patients_per_disease(patients: DataFrame) -> DataFrame:
    """``disease, patients, mean_weight`` with diseases compared case-insensitively."""
    w = strip_blanks(F.col("weight"))
    weight = F.when(w.rlike(NUMBER), w.try_cast("double"))
    return patients.groupBy(_disease().alias("disease")).agg(
        F.count(F.lit(1)).alias("patients"), F.avg(weight).alias("mean_weight"))


def k_anonymity_report(patients: DataFrame, k: int = K_ANONYMITY) -> DataFrame:
    """Quasi-identifier groups (gender, birth year, disease) of fewer than ``k``."""
    birth_year = F.substring(strip_blanks(F.col("dob")), -4, 4)
    return (patients.groupBy(F.col("gender"), birth_year.alias("birth_year"), _disease().alias("disease"))
            .agg(F.count(F.lit(1)).alias("patients"))
            .filter(F.col("patients") < k))


def research_release(patients: DataFrame, key: bytes | str, k: int = K_ANONYMITY) -> DataFrame:
    """``patient_token, gender, birth_decade, disease, weight`` of patients who resemble at least ``k - 1`` others.

    The token is the encrypted id, which only the holder of the key can trace back.  Patients alike in gender,
    birth decade and disease form a group; groups smaller than ``k`` are withheld.
    """
    hidden, weight = secret(patients.sparkSession, key), strip_blanks("weight")
    year = F.right(strip_blanks("dob"), F.lit(4))
    decade = F.when(year.rlike(r"\A[0-9]{4}\z"), F.concat(F.left(year, F.lit(3)), F.lit("0"))).otherwise("")
    rows = patients.select(
        encrypt_text(F.col("patient_id").cast("string"), hidden).alias("patient_token"),
        F.struct("gender", decade.alias("birth_decade"), _disease().alias("disease")).alias("alike"),
        F.when(weight.rlike(NUMBER), weight.try_cast("double")).alias("weight")).checkpoint()
    groups = rows.groupBy("alike").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= k)
    return join_spread(rows, groups, "alike").select("patient_token", "alike.*", "weight")
