"""vigil: Spark-native operators and pipelines for irregular clinical event data.

The package turns raw intensive-care extracts (patients, admissions, ICU stays and
the bedside, laboratory and output event tables) into a study cohort, an hourly
panel, fixed-horizon feature tables and model-ready inputs, and trains and
evaluates models on them with Spark ML.

Subpackages
-----------
sources    typed readers and writers for the raw and derived tables
functions  scalar Column builders (clock arithmetic, clinical formulas)
operators  generic DataFrame -> DataFrame operators (cleaning, joins, windows,
           reshaping, profiling, metrics, sketches)
plans      the clinical pipelines composed from the operators
streaming  continuously maintained versions of the hourly tables
models     feature preparation, forests and recurrent sequence models
"""

__version__ = "0.1.0"
