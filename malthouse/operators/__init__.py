"""DataFrame-to-DataFrame operators. They stay lazy; only sinks and jobs run actions."""
