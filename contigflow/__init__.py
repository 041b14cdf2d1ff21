"""contigflow: metagenome-assembled genome tables from binning, coverage and
classification outputs, as Spark jobs. See `contigflow.jobs` for the entry
points and README.md for the data model."""

__version__ = "0.1.0"
