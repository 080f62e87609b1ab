"""Plan-shaping helpers: report groups, anchor scaffolds, checked broadcasts
and the salted fan-out used for the every-store scope."""
