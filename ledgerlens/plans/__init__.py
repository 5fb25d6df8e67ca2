"""Report plans composed from the operators, and the jobs that publish and check them."""
