"""Clinical pipelines composed from the generic operators.

``ClinicalPipeline`` wires the raw extracts into the cohort, the hourly tables,
the hourly panel and the stay feature tables; each step is also available as a
plain function of DataFrames.
"""

from vigil.plans.pipeline import ClinicalPipeline

__all__ = ["ClinicalPipeline"]
