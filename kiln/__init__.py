"""kiln: data preparation, model fitting, batch scoring and evaluation on Spark.

The library covers four workloads over DataFrames:

* county statistics: current-row merging, feature screening, filling,
  scaling, exact splits, least squares, small feed-forward regressors;
* digit images: ingest and quarantine, normalisation, resizing, splits,
  batch scoring, classifier metrics and ROC curves;
* retina scans: image/mask pairing, decoding, Dice/IoU/cross-entropy;
* attributed graphs: validation, edge cleaning, normalised propagation,
  pooling, graph-convolution scoring and training;

plus training-log analytics (learning curves, early stopping, model
selection) and a versioned table of model tensors.

Every job is a function of a SparkSession and the folder holding the
Parquet tables; see ``kiln.plans``.
"""

__version__ = "0.1.0"
