"""End-to-end plans: the audit report and the jobs that read a folder of inputs."""
