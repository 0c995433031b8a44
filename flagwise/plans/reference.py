"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``.sql`` file beside the query modules computes one query's full result
over the workload's tables, registered as views under their table names. The
test suite compares the Spark queries with them.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

# Query function name -> reference SQL file (without the .sql suffix).
REFERENCE_FILES = {
    "pack_labels_query": "pack_labels",
    "label_class_distribution": "label_class_distribution",
    "label_prevalence": "label_prevalence",
    "dataset_profile": "dataset_profile",
    "split_train": "seeded_split_train",
    "split_test": "seeded_split_test",
    "svm_predict": "saved_model_votes",
    "subset_accuracy": "saved_model_subset_accuracy",
    "class_bits_query": "class_bits",
    "housing_split_profile": "housing_split_profile",
    "kernel_gamma": "kernel_gamma",
    "validate_indicator_rows": "indicator_quarantine",
    "confusion_matrix": "saved_model_confusion",
    "per_label_accuracy": "saved_model_label_accuracy",
    "recommend_table": "saved_model_recommendations",
    "split_class_balance": "seeded_split_class_balance",
    "unpack_labels_query": "model_class_flags",
    "header_groups": "csv_header_groups",
}


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
