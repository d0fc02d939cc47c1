"""The call-centre jobs: staging, warehouse, reports, measures and checks."""
