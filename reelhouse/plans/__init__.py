"""The jobs: warehouse builders, reports, routines, features, models, integrity and change feeds."""
