"""The marketplace's reports, scores, change jobs and policies as Spark plans."""
