"""Name -> job function, for tests that run every job with reference SQL."""

from fleetscope.plans.catalog import jobs


def job(name: str):
    return jobs()[name]
