"""Models trained on historical service days."""
