"""Output paths for the pipeline stages."""

from __future__ import annotations


class Workspace:
    """Root folder with one stored table per output of the four pipeline stages and the monthly jobs."""

    def __init__(self, folder: str):
        self.folder = str(folder).rstrip("/")
        self.journal = f"{self.folder}/_journal"

        self.panel = f"{self.folder}/panel"
        self.quarantine = f"{self.folder}/quarantine"

        self.features = f"{self.folder}/features"

        self.holdout = f"{self.folder}/holdout"
        self.feature_list = f"{self.folder}/feature_list"
        self.feature_relevance = f"{self.folder}/feature_relevance"
        self.trials = f"{self.folder}/trials"
        self.trial_slices = f"{self.folder}/trial_slices"
        self.model = f"{self.folder}/model"
        self.metrics = f"{self.folder}/metrics"
        self.roc_curve = f"{self.folder}/roc_curve"
        self.pr_curve = f"{self.folder}/pr_curve"
        self.attribution_summary = f"{self.folder}/attribution_summary"
        self.attribution_spread = f"{self.folder}/attribution_spread"
        self.report = f"{self.folder}/report"

        self.predictions = f"{self.folder}/predictions"

        self.load_quarantine = f"{self.folder}/load_quarantine"
        self.leads = f"{self.folder}/leads"
        self.prediction_history = f"{self.folder}/prediction_history"
