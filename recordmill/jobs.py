"""Runnable jobs: each takes a session and the folder holding the tables and
returns its result as a DataFrame.

Jobs that write (master loads, compaction, key-ordered rewrites, exports)
write below a fresh folder inside the session's ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import accounts as acct
from .operators import alike_names, birth_dates, disclosure, erasure, history, people
from .operators import master as mst
from .operators import reports as rpt
from .operators import search
from .plans import landing_jobs as lj
from .plans import metering as met
from .plans import settlement
from .plans.consolidate import LandingScan, consolidate, dedupe, ingestion_report, publish_consolidated, union_by_name
from .session import job_folder, materialize
from .sinks import master_store
from .sinks.publication import Publication
from .sources import workbooks
from .streaming import landing_stream, metered_requests
from .tables import Tables, read_table

# Time stamped on rows consolidated by these jobs; pass another to re-run a load.
DEFAULT_AS_OF = datetime(2026, 10, 1, 0, 0, 0)
# Account ids removed by the cascade-delete job: users created before this instant.
DELETE_CREATED_BEFORE = "2024-02-01 00:00:00"
REQUIRED_FIELDS = ["name", "email"]
EQUALITY_FILTERS = {"city": "norvik", "dob": ""}
# Whose erasure the erasure job carries out: everyone with an address of this domain.
ERASED_DOMAIN = "@courier.test"
PAGE = {"name_like": "ma", "email_like": None, "limit": 100, "offset": 200}


def landing_scan(spark: SparkSession, folder: str) -> LandingScan:
    """The landing readers over what the folder holds now."""
    t = Tables(spark, folder)
    return LandingScan(t.landing_files, t.landing_lines)


def _out(spark: SparkSession, name: str) -> str:
    return job_folder(spark, "recordmill", name, uuid.uuid4().hex)


def _accounts(t: Tables) -> met.AccountTables:
    return met.AccountTables(t.users, t.api_keys, t.credits, t.signups, t.topups)


def _state_name(spark: SparkSession, folder: str, name: str, snapshot: str) -> str:
    """A name for the state that a job keeps for one input folder; a new version of the table ``snapshot`` starts it anew."""
    version = read_table(spark, folder, snapshot).select(
        F.max("_metadata.file_modification_time").cast("string"), F.max("_metadata.file_size")).first()
    return f"{name}-{hashlib.sha256(f'{folder.rstrip('/')} {tuple(version)}'.encode()).hexdigest()[:16]}"


def _publication(spark: SparkSession, folder: str, name: str, snapshot: str) -> Publication:
    """Where a job publishes its results for one input folder, see ``_state_name``."""
    return Publication(spark, job_folder(spark, "recordmill", "published", _state_name(spark, folder, name, snapshot)))


def _result(spark: SparkSession, folder: str, job: str, snapshot: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Publish the tables that a job leaves, together, and return the first of them as published."""
    publication = _publication(spark, folder, job, snapshot)
    publication.publish(tables)
    return publication.latest(next(iter(tables)))


# ---- landing folder ---------------------------------------------------------

def discover_landing_files(spark, folder):
    return lj.file_formats(landing_scan(spark, folder))


def detect_file_encoding(spark, folder):
    return lj.file_encodings(landing_scan(spark, folder))


def triage_landing_files(spark, folder):
    return landing_scan(spark, folder).triage


def choose_csv_delimiter(spark, folder):
    return lj.csv_delimiters(landing_scan(spark, folder))


def scan_csv_contacts(spark, folder):
    return lj.csv_records(landing_scan(spark, folder))


def scan_json_lines(spark, folder):
    return lj.json_lines_records(landing_scan(spark, folder))


def scan_json_documents(spark, folder):
    return lj.json_document_records(landing_scan(spark, folder))


def scan_xml_records(spark, folder):
    return lj.xml_records(landing_scan(spark, folder))


def scan_sql_dumps(spark, folder):
    return lj.sql_records(landing_scan(spark, folder))


def split_corrupt_json_lines(spark, folder):
    return _result(spark, folder, "corrupt-lines", "landing_files", {"quarantine": lj.corrupt_lines(landing_scan(spark, folder))})


def stringify_nested_values(spark, folder):
    return lj.stringified_json(landing_scan(spark, folder))


def flatten_nested_records(spark, folder):
    return lj.flattened_json(landing_scan(spark, folder))


def normalize_field_names(spark, folder):
    return lj.raw_field_names(landing_scan(spark, folder))


def resolve_column_aliases(spark, folder):
    return lj.column_aliases(landing_scan(spark, folder))


def normalize_identity_values(spark, folder):
    return lj.identity_values(landing_scan(spark, folder))


def clean_control_characters(spark, folder):
    return lj.cleaned_lines(landing_scan(spark, folder))


def cap_value_length(spark, folder):
    from .plans.consolidate import capped_values
    return capped_values(landing_scan(spark, folder))


def repair_truncated_json(spark, folder):
    return lj.repaired_json(landing_scan(spark, folder))


def recover_delimited_lines(spark, folder):
    return lj.recovered_csv(landing_scan(spark, folder))


def recover_json_lines(spark, folder):
    return lj.recovered_json(landing_scan(spark, folder))


def required_field_filter(spark, folder):
    return lj.required_fields(landing_scan(spark, folder), REQUIRED_FIELDS)


def compute_canonical_key(spark, folder):
    return lj.canonical_keys(landing_scan(spark, folder))


def union_sources_by_name(spark, folder):
    return union_by_name(landing_scan(spark, folder))


def dedupe_by_canonical_key(spark, folder):
    return dedupe(landing_scan(spark, folder))


def _published(scan: LandingScan, as_of, publication: Publication) -> DataFrame:
    """Publish a consolidation and return its dataset; an empty one if no run has found a readable file."""
    dataset = publish_consolidated(scan, as_of, publication)
    return consolidate(scan, as_of).limit(0) if dataset is None else dataset


def consolidate_landing(spark, folder, as_of=DEFAULT_AS_OF):
    """Publish the dataset of all text files with its quarantine and report, and return it."""
    return _published(landing_scan(spark, folder), as_of, _publication(spark, folder, "landing", "landing_files"))


def publish_contact_dataset(spark, folder, as_of=DEFAULT_AS_OF):
    """The same for the text files and workbooks together."""
    t = Tables(spark, folder)
    scan = LandingScan(t.landing_files, t.landing_lines, t.landing_workbooks)
    return _published(scan, as_of, _publication(spark, folder, "contacts", "landing_files"))


def scan_workbooks(spark, folder):
    """Records of all readable workbooks."""
    return workbooks.scan_workbooks(workbooks.workbook_rows(Tables(spark, folder).landing_workbooks))


def ingestion_report_job(spark, folder, as_of=DEFAULT_AS_OF):
    scan = landing_scan(spark, folder)
    return ingestion_report(scan, consolidate(scan, as_of))


def cast_for_storage(spark, folder, as_of=DEFAULT_AS_OF):
    return mst.cast_for_storage(consolidate(landing_scan(spark, folder), as_of), as_of)


def value_class_profile(spark, folder):
    return lj.value_classes(landing_scan(spark, folder))


def approx_distinct_people(spark, folder):
    return lj.distinct_people_estimate(landing_scan(spark, folder))


def parse_birth_dates(spark, folder):
    """Real dates for the birth dates of all scanned records."""
    return birth_dates.parse_birth_dates(landing_scan(spark, folder).resolved)


# ---- master table -------------------------------------------------------------

def read_master_evolved(spark, folder):
    return mst.read_evolved(Tables(spark, folder).master_records)


def compact_master_latest(spark, folder):
    path = _out(spark, "master_compacted")
    mst.compact_latest(Tables(spark, folder).master_records).write.parquet(path)
    return spark.read.parquet(path)


def master_change_history(spark, folder):
    """What changed in each master record, and when."""
    return history.change_history(Tables(spark, folder).master_records)


def apply_account_updates(spark, folder):
    """Write users and credits with the administrative changes, and return the outcome of each change."""
    t, path = Tables(spark, folder), _out(spark, "account_updates")
    users, credits, outcomes = acct.apply_account_updates(t.users, t.credits, t.account_updates)
    users.write.parquet(f"{path}/users.parquet")
    credits.write.parquet(f"{path}/credits.parquet")
    return outcomes


def master_duplicate_keys(spark, folder):
    return mst.duplicate_keys(Tables(spark, folder).master_records)


def email_domain_profile(spark, folder):
    return mst.email_domains(Tables(spark, folder).master_records)


def write_master_key_ordered(spark, folder):
    path = _out(spark, "master_ordered")
    master_store.write_key_ordered(Tables(spark, folder).master_records, path)
    return spark.read.parquet(path)


def evolve_master_schema(spark, folder, as_of=DEFAULT_AS_OF):
    return mst.evolved_schema(Tables(spark, folder).master_records, consolidate(landing_scan(spark, folder), as_of))


def load_master_append(spark, folder, as_of=DEFAULT_AS_OF, erased=None):
    """Append the newly consolidated rows to the master table, without the keys in ``erased`` (see ``erase_people``)."""
    path = _out(spark, "master_loaded")
    master_store.write_key_ordered(Tables(spark, folder).master_records, path)
    new_rows = mst.cast_for_storage(consolidate(landing_scan(spark, folder), as_of), as_of)
    master_store.append_to_master(spark, path, new_rows if erased is None else erasure.without_keys(new_rows, erased))
    return master_store.read_master(spark, path)


def load_master_skip_existing(spark, folder, as_of=DEFAULT_AS_OF):
    path = _out(spark, "master_loaded_once")
    master_store.write_key_ordered(Tables(spark, folder).master_records, path)
    new_rows = mst.cast_for_storage(consolidate(landing_scan(spark, folder), as_of), as_of)
    master_store.append_new_keys(spark, path, new_rows)
    return master_store.read_master(spark, path)


def export_master_warehouse(spark, folder):
    """Copy master_records into an in-process SQL database through JDBC."""
    url = f"jdbc:derby:memory:warehouse_{uuid.uuid4().hex[:12]};create=true"
    master = Tables(spark, folder).master_records
    rows = master.withColumn("ingest_timestamp", F.date_trunc("second", "ingest_timestamp"))
    master_store.export_jdbc(rows, url, "MASTER_RECORDS")
    back = spark.read.format("jdbc").option("url", url).option("dbtable", "MASTER_RECORDS").load()
    return back.toDF(*[c.lower() for c in back.columns])


def merge_person_profiles(spark, folder, as_of=DEFAULT_AS_OF):
    """One profile per person over the master table and the newly consolidated rows."""
    new_rows = mst.cast_for_storage(consolidate(landing_scan(spark, folder), as_of), as_of)
    return people.person_profiles(Tables(spark, folder).master_records, new_rows)


def _old_and_new(spark, folder, as_of):
    """The landing readers, the rows they would load, and these with all of the master table."""
    scan = landing_scan(spark, folder)
    new_rows = materialize(mst.cast_for_storage(consolidate(scan, as_of), as_of).select("canonical_key", *mst.CORE_COLUMNS))
    return scan, new_rows, Tables(spark, folder).master_records.select(*new_rows.columns).unionByName(new_rows)


def source_contribution_report(spark, folder, as_of=DEFAULT_AS_OF):
    """What each landing file was worth: its people who were new, known already, or found nowhere else."""
    scan, _, rows = _old_and_new(spark, folder, as_of)
    t = Tables(spark, folder)
    return people.source_contributions(t.landing_files, scan.wide, t.master_records, rows)


def resolve_misspelt_people(spark, folder, as_of=DEFAULT_AS_OF):
    """The person behind every key of the old and new rows, in spite of misspelt names and differently written contacts."""
    return alike_names.misspelt_people(_old_and_new(spark, folder, as_of)[2])


def erase_people(spark, folder, as_of=DEFAULT_AS_OF, emails=None):
    """Erase the people with the addresses in ``emails``, by default all of ``ERASED_DOMAIN``, and report their keys.

    Publishes the report (``erased``) together with ``master_records`` and
    ``usage_logs`` as they are without these people. Later loads take the report to leave them out.
    """
    _, new_rows, rows = _old_and_new(spark, folder, as_of)
    t = Tables(spark, folder)
    if emails is None:
        emails = rows.where(F.col("email").endswith(ERASED_DOMAIN)).select("email")
    erased = people.keys_of_people(rows, emails)
    logs, log_counts = erasure.erase_from_log(t.usage_logs, erased)
    return _result(spark, folder, "erasure", "master_records", {
        "erased": erasure.erasure_report(erased, t.master_records, new_rows, log_counts),
        "master_records": erasure.without_keys(t.master_records, erased), "usage_logs": logs})


def stream_landing_consolidation(spark, folder):
    """Consolidate the landing files that have arrived since the last run, and return all rows appended so far."""
    appended = landing_stream.consolidate_arrivals(spark, folder, _state_name(spark, folder, "landing", "master_records"))
    return appended.select("canonical_key", *mst.CORE_COLUMNS, "ingest_timestamp", "file_id")


def link_records_by_shared_contact(spark, folder):
    return mst.link_components(Tables(spark, folder).master_records)


# ---- search -------------------------------------------------------------------

def search_match_counts(spark, folder):
    t = Tables(spark, folder)
    return search.match_counts(search.filter_pairs(t.requests), t.master_records)


def ignore_case_search_counts(spark, folder):
    t = Tables(spark, folder)
    return search.match_counts(search.filter_pairs(t.requests, blank_is_null=False), t.master_records, lower=True)


def equality_filter_search(spark, folder):
    m = Tables(spark, folder).master_records
    return search.equality_search(m, EQUALITY_FILTERS).select(
        "canonical_key", "name", "email", "phone", "dob", "ingest_timestamp", "city")


def paged_search(spark, folder):
    m = Tables(spark, folder).master_records
    return search.paged_search(m, PAGE["name_like"], PAGE["email_like"], PAGE["limit"], PAGE["offset"]).select(
        "position", "canonical_key", "name", "email", "phone", "dob", "ingest_timestamp", "total_records")


def key_lookup_batch(spark, folder):
    t = Tables(spark, folder)
    return search.key_lookups(t.requests, t.master_records).select(
        "lookup_key", "found", "name", "email", "phone", "dob", "ingest_timestamp")


def search_term_popularity(spark, folder):
    t = Tables(spark, folder)
    return rpt.search_term_popularity(t.requests, t.api_keys, t.users)


# ---- accounts and metering ------------------------------------------------------

def price_requests(spark, folder):
    return acct.price_requests(Tables(spark, folder).requests)


def resolve_api_keys(spark, folder):
    t = Tables(spark, folder)
    return acct.resolve_api_keys(t.requests, t.api_keys, t.users)


def balance_lookup(spark, folder):
    t = Tables(spark, folder)
    return acct.balance_lookup(t.users, t.credits)


def balance_report(spark, folder):
    t = Tables(spark, folder)
    return acct.balance_report(t.users, t.credits)


def recent_usage_report(spark, folder):
    t = Tables(spark, folder)
    return acct.recent_usage_report(t.usage_logs, t.users)


def register_signups(spark, folder):
    """Outcome of every signup, published with the users, api_keys and credits that they leave and the rejected ones."""
    t = Tables(spark, folder)
    outcomes = acct.register_signups(t.signups, t.users).select("request_id", "status", "user_id", "email", "api_key", "credits_balance")
    users, api_keys, credits, rejected = acct.signup_snapshots(t.signups, t.users, t.api_keys, t.credits)
    return _result(spark, folder, "signups", "users", {
        "outcomes": outcomes, "users": users, "api_keys": api_keys, "credits": credits, "rejected": rejected})


def apply_topups(spark, folder):
    t = Tables(spark, folder)
    credits, unknown = acct.apply_topups(t.topups, t.users, t.credits)
    return _result(spark, folder, "topups", "credits", {"credits": credits, "unknown_emails": unknown})


def cascade_delete_users(spark, folder):
    t = Tables(spark, folder)
    deleted = t.users.where(F.col("created_at") < F.lit(DELETE_CREATED_BEFORE).cast("timestamp")).select("id")
    snaps, summary = acct.cascade_delete(t.users, t.api_keys, t.credits, t.usage_logs, deleted)
    base = _out(spark, "accounts_after_delete")
    for name, df in snaps.items():
        df.write.parquet(f"{base}/{name}")
    return summary


def constraint_audit(spark, folder):
    t = Tables(spark, folder)
    return acct.constraint_audit(t.users, t.api_keys, t.credits, t.usage_logs)


def guarded_debit_ledger(spark, folder):
    t = Tables(spark, folder)
    debits, credits = met.guarded_debit_ledger(t.requests, _accounts(t))
    return _result(spark, folder, "debits", "credits", {"debits": debits, "credits": credits})


def metered_request_batch(spark, folder):
    t = Tables(spark, folder)
    out, credits = met.metered_batch(t.requests, _accounts(t), t.master_records)
    out = materialize(out)
    return _result(spark, folder, "metered", "credits", {
        "outcomes": out.select(*met.OUTCOME_COLUMNS), "credits": credits, "usage_logs": met.usage_log_rows(out, t.usage_logs)})


def settle_requests_restartable(spark, folder):
    """Settle the requests of every day that is not settled yet, log what was charged, and return all outcomes."""
    t, publication = Tables(spark, folder), _publication(spark, folder, "settled-days", "credits")
    settled = settlement.settle_days(t.requests, _accounts(t), publication)
    settlement.log_settled(t.requests, _accounts(t), t.master_records, t.usage_logs, publication,
                           _publication(spark, folder, "settled-logs", "credits"))
    return settled.select("request_id", F.to_date("label").alias("batch_day"), "user_id", "status", "credits_charged", "balance_after")


def stream_metered_requests(spark, folder):
    """Meter the request files that have arrived since the last run, and return all outcomes."""
    name = _state_name(spark, folder, "metered", "credits")
    return metered_requests.meter_requests(spark, folder, name).drop("label")


def record_disclosure_audit(spark, folder):
    """Which master records the charged requests showed, to how many users, and when."""
    t = Tables(spark, folder)
    out, _ = met.metered_batch(t.requests, _accounts(t), t.master_records)
    return disclosure.disclosed_records(out, t.master_records)


def build_usage_log(spark, folder):
    t = Tables(spark, folder)
    out, _ = met.metered_batch(t.requests, _accounts(t), t.master_records)
    path = _out(spark, "usage_logs")
    master_store.write_usage_logs(met.usage_log_rows(out, t.usage_logs), path)
    return spark.read.parquet(path).drop("created_date")


def request_outcomes_by_day(spark, folder):
    t = Tables(spark, folder)
    out, _ = met.metered_batch(t.requests, _accounts(t), t.master_records)
    return met.request_outcomes_by_day(out)


def user_activity_summary(spark, folder):
    t = Tables(spark, folder)
    out, _ = met.metered_batch(t.requests, _accounts(t), t.master_records)
    return met.user_activity_summary(out)


def reconcile_balances(spark, folder):
    t = Tables(spark, folder)
    acc = _accounts(t)
    out, closing = met.metered_batch(t.requests, acc, t.master_records)
    return met.reconcile_balances(out, closing, acc)


# ---- usage reports ------------------------------------------------------------

def daily_usage_by_user(spark, folder):
    return rpt.daily_usage_by_user(Tables(spark, folder).usage_logs)


def top_spenders_by_day(spark, folder):
    t = Tables(spark, folder)
    return rpt.top_spenders_by_day(t.usage_logs, t.users)


def credits_vs_rows_returned(spark, folder):
    return rpt.credits_vs_rows_returned(Tables(spark, folder).usage_logs)


def late_request_report(spark, folder):
    return rpt.late_requests(Tables(spark, folder).requests)


def usage_latency_percentiles(spark, folder):
    return rpt.latency_percentiles(Tables(spark, folder).usage_logs)


# ---- streams --------------------------------------------------------------------

def stream_usage_windows(spark, folder):
    from .streaming.usage_windows import run_usage_windows
    return run_usage_windows(spark, folder)


def approx_search_match_counts(spark, folder):
    """Match totals for every distinct search filter, frequent ones estimated from a sample."""
    t = Tables(spark, folder)
    return search.estimated_match_counts(search.filter_pairs(t.requests), t.master_records)
