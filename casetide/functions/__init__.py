"""Column expressions that tolerate malformed input, plus model-fitting routines in ``arma``."""
