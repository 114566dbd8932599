"""DataFrame operators: star join, project timeline, Rayleigh fit, forecast."""
