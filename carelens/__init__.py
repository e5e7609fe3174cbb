"""carelens: hospital mortality risk modelling on Spark DataFrames.

The package builds a modelling cohort from hospital episode extracts and
death registrations, encodes diagnoses as Charlson, Elixhauser or CCS
features, fits and calibrates one classifier per primary-diagnosis stratum,
and scores the models on a held-out year.  Every step is a Spark job, so no
stratum has to fit on one machine.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
