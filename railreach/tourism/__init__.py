"""Station and POI analytics: proximity, reachability by train and station scoring."""
