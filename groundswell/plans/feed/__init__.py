"""Jobs that frame, decode, publish and monitor the raw feed."""
