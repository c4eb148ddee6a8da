"""Warehouse datasets, reports, basket analyses and models as DataFrame
functions, plus :mod:`storeledger.plans.jobs` with one entry point per job."""
