"""campuslens: Spark-native institutional-research analytics.

Reusable DataFrame operators (survivorship deduplication, reconciliation,
snapshot diffs, frequency profiles, transition matrices, questionnaire counts,
masking) and the reports built from them over student, admissions, aid,
staffing and state-reporting tables.
"""

__version__ = "0.1.0"
