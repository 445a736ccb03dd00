"""The staged download job: stopped and restarted, it ends with the fills of one uninterrupted run."""

import pytest

from fillflow.plans import ingest_jobs
from fillflow.plans import resume_ingest as resume
from fillflow.storage import read_table, run_folder


def _rows(df):
    return sorted(df.collect(), key=str)


@pytest.fixture(scope="module")
def one_run(spark, sf0001):
    return _rows(ingest_jobs.ingest_account_fills(spark, sf0001))


def _inputs(spark, tables):
    return ingest_jobs.fill_pages(spark, tables), read_table(spark, tables, "accounts")


def test_stopped_after_every_batch_equals_one_run(spark, sf0001, one_run):
    pages, accounts = _inputs(spark, sf0001)
    root = run_folder(spark, "resume_test")
    starts = 1
    while not resume.resume_ingest(spark, pages, accounts, root, batch_days=1, max_batches=1):
        starts += 1
    batches = resume.finished_batches(spark, root)
    assert starts == len(batches) + 1 or starts == len(batches)
    assert len(batches) > 1
    assert _rows(resume.resumed_fills(spark, root)) == one_run


def test_batch_stopped_before_its_marker_is_done_once(spark, sf0001, one_run, monkeypatch):
    pages, accounts = _inputs(spark, sf0001)
    root = run_folder(spark, "resume_test")
    real = resume.append_version
    failed = []

    def fail_first_marker(df, path, batch_id, *args):
        if path.endswith("/progress") and not failed:
            failed.append(batch_id)
            raise RuntimeError("stopped before the marker")
        return real(df, path, batch_id, *args)

    monkeypatch.setattr(resume, "append_version", fail_first_marker)
    with pytest.raises(RuntimeError):
        resume.resume_ingest(spark, pages, accounts, root, batch_days=1)
    assert resume.finished_batches(spark, root) == set()
    monkeypatch.setattr(resume, "append_version", real)
    assert resume.resume_ingest(spark, pages, accounts, root, batch_days=1)
    assert _rows(resume.resumed_fills(spark, root)) == one_run
    chosen = resume.chosen_runs(spark, root)
    assert chosen.count() == chosen.select("account_id").distinct().count()


def test_restart_after_the_end_changes_nothing(spark, sf0001, one_run):
    pages, accounts = _inputs(spark, sf0001)
    root = run_folder(spark, "resume_test")
    assert resume.resume_ingest(spark, pages, accounts, root, batch_days=1)
    before = resume.finished_batches(spark, root)
    assert resume.resume_ingest(spark, pages, accounts, root, batch_days=1)
    assert resume.finished_batches(spark, root) == before
    assert _rows(resume.resumed_fills(spark, root)) == one_run


def test_registered_job_equals_one_run_at_sf001(spark, sf001):
    got = _rows(resume.resume_page_ingest(spark, sf001))
    assert got == _rows(ingest_jobs.ingest_account_fills(spark, sf001))
    assert len(got) > 0


def test_restart_reads_only_the_pages_stored_by_batch(spark, sf0001, one_run):
    pages, accounts = _inputs(spark, sf0001)
    root = run_folder(spark, "resume_test")
    assert not resume.resume_ingest(spark, pages, accounts, root, batch_days=60, max_batches=1)
    assert resume.resume_ingest(spark, pages.limit(0), accounts, root, batch_days=60)
    assert _rows(resume.resumed_fills(spark, root)) == one_run
