"""DataFrame operators: corpus filters, profiles, sampling, features, training, scoring."""
