"""Convergence check for iterative model training."""

MAX_ITERATIONS = 500


class ConvergenceError(RuntimeError):
    """Training reached the iteration limit, so the model may not have converged."""


def check_convergence(model_name: str, iterations: int, max_iterations: int) -> None:
    if iterations >= max_iterations:
        raise ConvergenceError(
            f"{model_name} did not settle within {max_iterations} iterations"
        )
