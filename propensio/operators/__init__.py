"""DataFrame operators: cleaning, encoding, profiling, sampling, joins, trials, calibration."""
