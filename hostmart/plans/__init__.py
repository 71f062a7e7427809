"""End-to-end warehouse pipelines: initial load, model build, monthly refresh and analyst report."""
